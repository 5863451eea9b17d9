"""Test ``s3a://`` jobs without an object store by mapping buckets to local directories."""

import uuid

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from cartage.sources.storage import Location
from cartage.sources.store import ObjectStore, task_filesystem

_MOUNT_SETTINGS = {
    "fs.s3a.impl": "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme",
    "mapreduce.outputcommitter.factory.scheme.s3a": (
        "org.apache.hadoop.mapreduce.lib.output.FileOutputCommitterFactory"
    ),
    # Avoid these two listing modes: both spawn a process per file on a local mount.
    "spark.sql.sources.useListFilesFileSystemList": "",
    "spark.sql.sources.ignoreDataLocality": "true",
}


class LocalS3Store(ObjectStore):
    """Object store that maps a session's ``s3a://`` buckets to subdirectories of ``root``.

    Paths, listings and missing buckets behave as they do on a real object store. Endpoints,
    credentials and S3 commit protocols are not exercised.
    """

    def __init__(self, spark: SparkSession, root: str, **connection_options):
        super().__init__(**connection_options)
        self.root = Location(spark, root)
        for key, value in _MOUNT_SETTINGS.items():
            spark.conf.set(key, value)

    def missing_bucket(self, prefix: str) -> str:
        """Return the URI of a bucket that does not exist yet.

        Hadoop caches a bucket's mount for the life of the process, so each name is unique.
        """
        bucket = f"{prefix}-{uuid.uuid4().hex[:12]}"
        mount_target = (self.root / bucket).uri
        self.root.spark.conf.set(
            f"fs.viewfs.mounttable.{bucket}.linkFallback", mount_target
        )
        return f"s3a://{bucket}"

    def new_bucket(self, prefix: str) -> str:
        """Create an empty bucket and return its URI."""
        uri = self.missing_bucket(prefix)
        self.create_bucket(self.root.spark, uri.removeprefix("s3a://"))
        return uri

    def client(
        self, spark: SparkSession, bucket: str, **options
    ) -> arrow_fs.FileSystem:
        filesystem, root = task_filesystem(self.root)
        return arrow_fs.SubTreeFileSystem(root, filesystem)
