"""Connect a Spark session to an S3-compatible object store."""

import re
from dataclasses import dataclass, field

from pyarrow import ArrowException
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from cartage.errors import Refused
from cartage.sources.storage import Location

# S3's rule for bucket names: 3 to 63 lower-case letters, digits, dots and hyphens, starting
# and ending with a letter or digit, without consecutive dots and not formatted as an IP address.
BUCKET_NAME = (
    r"^(?!.*\.\.)(?![0-9]+(?:\.[0-9]+){3}$)[a-z0-9][a-z0-9.-]{1,61}[a-z0-9](?![\s\S])"
)

# Hadoop credential providers whose credentials the Arrow client can also resolve: from the
# configuration, a credential store, the environment, a profile, or an instance or container role.
_KNOWN_PROVIDERS = re.compile(
    r"\.(?:SimpleAWS|TemporaryAWS|EnvironmentVariable|Profile|IAMInstance|InstanceProfile"
    r"|Container|WebIdentityTokenFile|Default)CredentialsProvider\Z"
)


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for the object store behind ``s3a://`` paths.

    Omit the keys to use Hadoop's credential providers, such as the environment or an
    instance profile. Self-hosted stores need path-style addressing, so it is the default.
    """

    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True

    def connect(self, spark: SparkSession) -> None:
        """Apply these settings to the session. Hadoop reads them when a bucket is first used."""
        conf = {
            "fs.s3a.endpoint": self.endpoint,
            "fs.s3a.access.key": self.access_key,
            "fs.s3a.secret.key": self.secret_key,
            "fs.s3a.path.style.access": str(self.path_style).lower(),
        }
        for key, value in conf.items():
            if value is not None:
                spark.conf.set(key, value)

    def create_bucket(self, spark: SparkSession, bucket: str) -> None:
        """Create a bucket with the S3 client, since Hadoop cannot create buckets."""
        self.client(spark, bucket, allow_bucket_creation=True).create_dir(bucket)

    def client(
        self, spark: SparkSession, bucket: str, **options
    ) -> arrow_fs.FileSystem:
        """Return an object store client for operations that Hadoop does not support."""
        return s3_client(spark, bucket, **options)


def check_bucket_name(bucket: str) -> None:
    if not re.fullmatch(BUCKET_NAME, bucket):
        raise Refused("bad_bucket_name", f"a store would not accept {bucket!r}")


def s3_client(spark: SparkSession, bucket: str, **options) -> arrow_fs.S3FileSystem:
    """Build an Arrow S3 client from the session's endpoint and credentials for ``bucket``.

    Credentials are also looked up in Hadoop's credential stores. Raises ``Refused`` for a provider
    that Arrow does not support, as the client would otherwise use a different identity from Spark.
    """
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    wrap_chars = getattr(spark._jvm, "java.nio.CharBuffer").wrap

    def get_setting(name: str) -> str | None:
        return (
            conf.get(f"fs.s3a.bucket.{bucket}.{name}")
            or conf.get(f"fs.s3a.{name}")
            or None
        )

    def get_secret(name: str) -> str | None:
        secrets = (
            conf.getPassword(f"fs.s3a.{scope}{name}")
            for scope in (f"bucket.{bucket}.", "")
        )
        return next(
            (wrap_chars(secret).toString() for secret in secrets if secret), None
        )

    providers = re.findall(r"[^\s,]+", get_setting("aws.credentials.provider") or "")
    if unsupported := [
        provider for provider in providers if not _KNOWN_PROVIDERS.search(provider)
    ]:
        raise Refused(
            "unsupported_credentials", f"only Hadoop can use {unsupported[0]}"
        )
    return arrow_fs.S3FileSystem(
        endpoint_override=get_setting("endpoint"),
        region=get_setting("endpoint.region") or "us-east-1",
        scheme="http" if get_setting("connection.ssl.enabled") == "false" else "https",
        access_key=get_secret("access.key"),
        secret_key=get_secret("secret.key"),
        session_token=get_secret("session.token"),
        force_virtual_addressing=get_setting("path.style.access") != "true",
        **options,
    )


def task_filesystem(location: Location) -> tuple[arrow_fs.FileSystem, str]:
    """Return a serializable filesystem for Python tasks, and the location's path on it."""
    uri = location.real_uri()
    if uri.startswith("file:"):
        return arrow_fs.LocalFileSystem(), uri.removeprefix("file:")
    if uri.startswith("s3a://"):
        return s3_client(location.spark, location.bucket), uri.removeprefix(
            "s3a://"
        ).rstrip("/")
    return arrow_fs.FileSystem.from_uri(uri)


def tasks_can_open(location: Location) -> bool:
    """Return whether Arrow supports the location's filesystem and credential providers."""
    try:
        task_filesystem(location)
    except (Refused, OSError, ArrowException):
        return False
    return True
