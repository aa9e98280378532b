"""Secrets in texts, told apart from widely copied examples by how many owners hold the same string.

A placeholder from a manual stands in the texts of many owners; a live credential stands in those of one or two.
Assigned passwords, access keys and hexadecimal strings are always reported. Other long random-looking strings are
reported only if they belong to few owners.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.llm.tables import run_folder, whole_text, written
from cohortica.sources.tables import read_table

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
LONG = "(?<![A-Za-z0-9])[A-Za-z0-9]{20,}"
KINDS = ["assign", "access", "hex", "owned"]
SPAN = "array<struct<start: long, kind: int, end: long, digest: string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _running_totals(numbers: Column) -> Column:
    """The sum up to and with each number of a non-empty array.

    Numbers are added in runs of about the square root of their count, so that a text with very many matches costs
    far less than the square of their number.
    """

    def total(some: Column) -> Column:
        return F.aggregate(some, F.lit(0).cast("long"), lambda a, b: a + b)

    def within(numbers: Column, width: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / width).cast("int")),
                           lambda run: total(F.slice(numbers, run * width + 1, width)))
        before = _let(runs, lambda runs: F.transform(runs, lambda _, run: total(F.slice(runs, F.lit(1), run))))
        return _let(before, lambda before: F.transform(numbers, lambda _, at: F.get(
            before, F.floor(at / width).cast("int")) + total(F.slice(
                numbers, F.floor(at / width).cast("int") * width + 1, at % width + 1))))

    return _let(numbers, lambda numbers: _let(F.ceil(F.sqrt(F.size(numbers))).cast("int"),
                                              lambda width: within(numbers, width)))


def matches(text: Column, pattern: str) -> Column:
    """``start``, ``end`` (code points, exclusive) and ``value`` of all matches, leftmost first, without overlaps."""
    # What lies between matches tells where they are: split() and regexp_extract_all() find the same ones.
    steps = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern),
                       lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")))
    found = _let(F.filter(steps, lambda s: s.value.isNotNull()), lambda steps: F.zip_with(
        steps, _running_totals(F.transform(steps, lambda s: (s.gap + F.length(s.value)).cast("long"))),
        lambda s, end: F.struct((end - F.length(s.value)).alias("start"), end.alias("end"), s.value.alias("value"))))
    none = F.array().cast("array<struct<start: long, end: long, value: string>>")
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def _spans(found: Column, kind: str, secret: Callable[[Column], Column] = lambda value: value) -> Column:
    """Matches as spans with the digest of what is secret in them, so that no secret is written anywhere."""
    return F.transform(found, lambda m: F.struct(
        m.start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m.end.alias("end"),
        F.sha2(secret(m.value), 256).alias("digest"))).cast(SPAN)


def certain_spans(text: Column) -> Column:
    """Assigned values of six characters or more, access keys and long hexadecimal strings, by place."""

    def assigned(value: Column) -> Column:
        return F.regexp_extract(value, ASSIGNED, 2)

    long_enough = F.filter(matches(text, ASSIGNED), lambda m: F.length(assigned(m.value)) >= 6)
    return F.array_sort(F.concat(_spans(long_enough, "assign", assigned), _spans(matches(text, ACCESS), "access"),
                                 _spans(matches(text, HEX), "hex")))


def possible_spans(text: Column) -> Column:
    """Strings of 20 or more letters and digits that look random and lie outside the certain ones."""

    def random(value: Column) -> Column:
        digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
        return (F.regexp_like(value, F.lit("^[A-Za-z0-9]{20,}$")) & ~F.regexp_like(value, F.lit(f"^({ACCESS}|{HEX})$"))
                & digits.between(3, F.length(value) - 3) & (F.size(F.array_distinct(F.split(value, ""))) >= 10))

    every = f"{ASSIGNED}|(?-i:{ACCESS}|{HEX})|{LONG}"
    return _spans(F.filter(matches(text, every), lambda m: random(m.value)), "owned")


def holders(spans: DataFrame) -> DataFrame:
    """``digest``, and the distinct ``owners`` and ``repositories`` that hold it.

    ``spans`` has ``digest``, ``owner`` and ``repository``. Repeats within a repository are dropped before anything
    is gathered by string, so a string in a third of all texts is counted by many tasks.
    """
    return spans.select("digest", "owner", "repository").distinct().groupBy("digest").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", most_owners: int = 2) -> DataFrame:
    """``doc_id``, ``spans``, ``n_owned`` and ``n_copied`` of each row of ``docs``.

    ``spans`` is an array of ``start``, ``kind`` (its place in ``KINDS``), ``end`` and ``digest``, by place and kind.
    A string held by more than ``most_owners`` owners is a copied example: ``n_copied`` counts such spans and
    ``n_owned`` all others. The certain kinds stay in ``spans`` either way; the kind ``owned`` has only strings that are
    no examples, and may enclose a certain span. Where the owner is null, each repository counts as an owner.

    A null or empty text has no spans. Rows with null or repeated ids are scanned one by one, and all rows are returned.
    """
    folder = run_folder(docs.sparkSession, "secret_scans")
    place = F.coalesce(F.col(repository).cast("string"), F.lit(""))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), place.alias("repository"),
                        F.coalesce(F.col(owner).cast("string"), F.concat(F.lit("repository "), place)).alias("owner"),
                        whole_text().alias("text"))
    found = found.select("doc_id", "owner", "repository", certain_spans(F.col("text")).alias("certain"),
                         possible_spans(F.col("text")).alias("possible"), F.monotonically_increasing_id().alias("row"))
    found = written(found, f"{folder}/found")

    spans = found.select("row", "owner", "repository", F.explode(F.concat("certain", "possible")).alias("span"))
    spans = spans.withColumn("digest", F.col("span.digest"))
    examples = holders(spans).where(F.col("owners") > most_owners).select("digest", F.lit(True).alias("example"))
    example = F.coalesce("example", F.lit(False))
    judged = spans.join(examples, "digest", "left").groupBy("row").agg(
        F.count_if(~example).alias("n_owned"), F.count_if(example).alias("n_copied"),
        F.collect_list(F.when(~example & (F.col("span.kind") == KINDS.index("owned")), F.col("span"))).alias("added"))
    return found.join(judged, "row", "left").select(
        "doc_id", F.array_sort(F.concat("certain", F.coalesce("added", F.array().cast(SPAN)))).alias("spans"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_owned", "n_copied")))


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents, as ``kind:start:end``; ``base_sha256`` covers the kinds that are always reported."""
    certain = F.filter("spans", lambda s: s.kind < KINDS.index("owned"))

    def listed(spans: Column) -> Column:
        kinds = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return find_secrets(read_table(spark, root, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        "n_owned", "n_copied")
