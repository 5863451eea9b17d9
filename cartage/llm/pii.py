"""Replace personal data by surrogates, in built-in functions alone.

An entity gets one surrogate wherever the corpus mentions it, however it is written there, and no
other entity gets the same. Only the documents with a mention are ever shuffled. A value that most
of them share is aggregated before, and salted in the join that hands out its surrogate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cartage.functions.columns import union_all, with_cached_column
from cartage.llm.expressions import interleave, let, find_matches
from cartage.llm.pii_patterns import (
    ANY_ENTITY_PATTERN,
    END,
    FEMALE_TITLES,
    GIVEN_NAMES,
    MALE_TITLES,
    NAME_WORD,
    ENTITY_PATTERNS,
    START,
    GivenNames,
    person_pattern,
    titled_given_name_pattern,
)
from cartage.llm.surrogates import (
    canonicalize,
    given_name_surrogate,
    generate_surrogate,
    apply_original_format,
)
from cartage.session import materialize, materialize_with_counts
from cartage.skew import salted_join

_ENTITY_KEY_COLUMNS = ["kind", "value"]
_MAX_ATTEMPTS = 64


def replace_pii(
    docs: DataFrame,
    key: str,
    *,
    given_names: GivenNames = GIVEN_NAMES,
    text_column: str = "text",
    count_column: str | None = None,
) -> DataFrame:
    """``docs`` with surrogates for the entities of :mod:`cartage.llm.pii_patterns` in its texts.

    Those are email and IP addresses, phone, card, bank account and social security numbers,
    credentials, and people's names. Once a document names someone in full or with a title, each
    of those words is replaced throughout it. Surrogates follow from the secret ``key``; whoever
    has it can test a guess, and the query plan holds values derived from it. The documents with
    a mention and the table from value to surrogate are left, unmasked, in the session's scratch
    folder: guard and expire that like the corpus itself. If a format has so few values that 64
    draws find no free one, which only addresses can, a ``RuntimeError`` is raised.

    ``given_names`` lists capitalised names by script and gender; the default has only common
    ones. Each becomes another of its list. Any other surrogate differs from every original. An
    unlisted given name takes its gender from a title such as Mrs, and its surrogate ends
    accordingly. Where documents disagree, those with more mentions of it win; a tie gives none.

    All columns are kept, whatever their names, and no id is needed. ``count_column`` adds or
    replaces a column with the number of replacements. Null texts stay null, and texts without a
    mention are unchanged. Texts of any length are read whole, repeated rows get equal results,
    and no rows give no rows.
    """
    places = [f"c{place}" for place in range(len(docs.columns))]
    text_name = places[docs.columns.index(text_column)]
    rows = docs.toDF(*places)
    text = col(text_name).cast("string")
    person = person_pattern(given_names)
    given = given_name_surrogate(col("mention"), key, given_names)
    has_mention = coalesce(
        text.rlike(f"{START}(?:{ANY_ENTITY_PATTERN}|{person}){END}"), lit(False)
    )

    people = array_join(find_matches(text, START + person + END, 1), " ")
    names = array_distinct(find_matches(people, NAME_WORD))
    private = rows.filter(has_mention).withColumns(
        {"row": monotonically_increasing_id(), "names": names}
    )
    private = materialize(private, "private-documents")
    choices = concat_ws("|", lit(f"{START}(?:{ANY_ENTITY_PATTERN}"), "names")
    pattern = concat(choices, lit(f"){END}"))

    found = private.select("row", inline(_extract_mentions(text, pattern)))
    replacements = _build_replacements(
        materialize(_parse_mentions(found, given), "mentions"), key
    )

    new_text = interleave(split(text, pattern, -1), col("new"))
    rewritten = private.join(replacements, "row").withColumns(
        {text_name: new_text, "count": size("new")}
    )
    untouched = rows.filter(~has_mention).withColumns(
        {text_name: text, "count": lit(0)}
    )
    result = rewritten.select(*places, "count").unionByName(untouched)
    kept = [
        col(place).alias(name)
        for place, name in zip(places, docs.columns)
        if name != count_column
    ]
    return result.select(
        *kept, *([col("count").alias(count_column)] if count_column else [])
    )


def _extract_mentions(text: Column, pattern: Column) -> Column:
    """Each ``mention`` with its ``place``, and the ``gender`` that the text's titles give it."""
    with_names = when(size("names") > 0, text).otherwise("")
    female, male = (
        array_distinct(find_matches(with_names, titled_given_name_pattern(titles), 1))
        for titles in (FEMALE_TITLES, MALE_TITLES)
    )

    def described(titled: Column, mention: Column, place: Column) -> Column:
        is_female, is_male = (
            array_contains(titled[n], mention).cast("int") for n in (0, 1)
        )
        gender = (is_female - is_male).alias("gender")
        return struct(place.alias("place"), mention.alias("mention"), gender)

    found = regexp_extract_all(text, pattern, 0)
    return let(
        array(female, male),
        lambda titled: transform(
            found, lambda mention, place: described(titled, mention, place)
        ),
    )


def _parse_mentions(found: DataFrame, given: Column) -> DataFrame:
    """Each mention's ``kind``, ``lead``, ``body`` and canonical ``value``, or ``given`` name."""
    mention = col("mention")

    def parts(kind: str, lead: Column, body: Column) -> Column:
        return struct(lit(kind).alias("kind"), lead.alias("lead"), body.alias("body"))

    readings = []
    for kind, lead, body in ENTITY_PATTERNS:
        whole = rf"\A({lead})({body})\z"
        groups = (regexp_extract(mention, whole, group) for group in (1, 2))
        readings.append(when(mention.rlike(whole), parts(kind, *groups)))
    read = with_cached_column(
        found, "parts", coalesce(*readings, parts("surname", lit(""), mention))
    )
    return read.select(
        "row",
        "place",
        "gender",
        "parts.*",
        canonicalize(col("parts.kind"), col("parts.body")).alias("value"),
        given.alias("given"),
    )


def _build_replacements(mentions: DataFrame, key: str) -> DataFrame:
    """Per ``row``, the ``new`` text of each of its mentions, in their order."""
    unlisted = mentions.filter(col("given").isNull())
    entities = unlisted.groupBy(_ENTITY_KEY_COLUMNS).agg(
        F.sum("gender").alias("gender")
    )
    assigned = salted_join(
        mentions, _assign_surrogates(entities, key), _ENTITY_KEY_COLUMNS, "left"
    )
    body = coalesce(
        "given", apply_original_format(col("kind"), col("body"), col("surrogate"))
    )
    placed = struct("place", concat("lead", body).alias("text"))
    return assigned.groupBy("row").agg(
        sort_array(collect_list(placed))["text"].alias("new")
    )


def _assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and a ``surrogate`` that is no other's value or surrogate.

    Of the entities that draw the same free surrogate the smallest gets it; the others draw again.
    """
    kind = col("kind")
    value = col("value")
    is_won = col("is_won")
    by_claim = Window.partitionBy("kind", "surrogate").orderBy(value.asc_nulls_first())
    pending = entities
    taken = [entities.select(kind, value.alias("surrogate"))]
    assigned = []
    for attempt in range(_MAX_ATTEMPTS):
        drawn = generate_surrogate(kind, value, col("gender"), key, attempt)
        claims = pending.select(kind, value, "gender", drawn.alias("surrogate"))
        rivals = claims.unionByName(union_all(taken), allowMissingColumns=True)
        ranked = rivals.withColumn("is_won", row_number().over(by_claim) == 1)
        judged = ranked.filter(value.isNotNull())
        judged, n_lost = materialize_with_counts(judged, "surrogates", ~is_won)
        assigned.append(judged.filter(is_won).drop("gender", "is_won"))
        if not n_lost:
            return union_all(assigned)
        pending = judged.filter(~is_won)
        taken.append(assigned[-1].select(kind, "surrogate"))
    raise RuntimeError(
        f"{n_lost} addresses found no free surrogate; their format is exhausted"
    )
