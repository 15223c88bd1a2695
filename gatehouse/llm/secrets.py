"""Find secrets in texts and tell live credentials from widely copied examples.

Patterns find the candidates. A key that stands in many owners' repositories comes from some manual
or sample, whereas a live credential stays with its owner. So one aggregation over the whole corpus
counts, for the hash of each candidate value, the distinct repositories and owners that hold it.
Kinds of findings:

- ``assign``: a value given to a name such as ``password`` or ``api_key``.
- ``access``: an access key id, ``AKIA`` and at least 16 capitals or digits.
- ``hex``: at least 24 lower-case hexadecimal digits in a row.
- ``live``: a value of these, or of the weaker patterns below, that few owners have.

Every step is a DataFrame expression. Only hashes of the values are stored.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.llm.storage import stored
from gatehouse.sources.tables import read_table

#: A value with at least this many owners is an example that was copied around.
EXAMPLE_OWNERS = 5
#: Kinds that are reported however many owners a value has.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "live")

#: Pattern and the group that holds the value, which ends the match. Repetition is possessive where
#: nothing could be given back anyway, so that long texts take linear time.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?+\x20*+[:=]\x20*+["']?+"""
               r"([A-Za-z0-9+/_.=-]++)", 1),
    "access": (r"AKIA[A-Z0-9]{16,}+", 0),
    "hex": (r"[0-9a-f]{24,}+", 0),
    # The password in a web address, and the value of an authorization header.
    "login": (r"://[^\s/@:]++:([^\s/@]++)(?=@)", 1),
    "bearer": (r"(?i:bearer)\x20++([A-Za-z0-9._~+/=-]{16,}+)", 1),
    # Tokens that bear their issuer's mark, signed web tokens, and private keys.
    "issued": (r"(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|eyJ)[A-Za-z0-9._-]{16,}+", 0),
    "private": (r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++", 0),
}
#: Marks of which a text holds at least one, in lower case, if the pattern matches. Looking for them
#: first is much faster than trying the pattern everywhere.
MARKS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "login": ("://",),
    "bearer": ("bearer",),
    "issued": ("_", "glpat-", "xox", "eyj"),
}
_SHORTEST_ASSIGNED = 6


def _matches(kind: str, text: Column) -> Column:
    found = F.coalesce(F.regexp_extract_all(text, F.lit(PATTERNS[kind][0]), F.lit(0)), F.array())
    if kind not in MARKS:
        return found
    plain = F.lower(text)
    return F.when(reduce(or_, (F.contains(plain, F.lit(mark)) for mark in MARKS[kind])), found).otherwise(
        F.array())


def _pieces(kind: str, matches: Column, text: Column) -> Column:
    """Every match of a kind, with the length of the text between it and the one before."""
    pattern, group = PATTERNS[kind]
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))

    def piece(match: Column, gap: Column) -> Column:
        # One pattern asks for an at-sign to follow, and no value holds one.
        value = F.regexp_extract(F.concat(match, F.lit("@")), pattern, group)
        return F.struct(F.lit(kind).alias("pattern"), F.length(gap).alias("gap"),
                        F.length(match).alias("length"), F.length(value).alias("value_length"),
                        F.md5(value).alias("key"))

    return F.when(F.size(matches) > 0, F.zip_with(matches, gaps, piece)).otherwise(F.array())


def _candidates(texts: DataFrame) -> DataFrame:
    """Place and key of every candidate in the stored texts.

    Positions are running sums within a text, so it may hold any number of candidates.
    """
    before = Window.partitionBy("row", "pattern").orderBy("at")
    return (texts.select("row", "repository", "owner", F.posexplode("pieces").alias("at", "piece"))
            .select("row", "repository", "owner", "at", "piece.*")
            .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before))
            .where((F.col("pattern") != "assign") | (F.col("value_length") >= _SHORTEST_ASSIGNED)))


def _findings(candidate: Column) -> Column:
    """The findings that one candidate leads to: its own kind, and whether it is live."""
    def finding(kind: Column, length: Column) -> Column:
        return F.struct((candidate["end"] - length).alias("start"), kind.cast("int").alias("kind"),
                        candidate["end"].alias("end"), candidate["repositories"].alias("repositories"),
                        candidate["owners"].alias("owners"))

    own = F.array_position(F.array(*map(F.lit, BASE_KINDS)), candidate["pattern"]) - 1
    return F.concat(
        F.when(own >= 0, F.array(finding(own, candidate["length"]))).otherwise(F.array()),
        F.when(candidate["owners"] < EXAMPLE_OWNERS,
               F.array(finding(F.lit(KINDS.index("live")), candidate["value_length"]))).otherwise(F.array()))


def find_secrets(documents: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """Secrets in every document: ``doc_id`` and ``secrets``, sorted by place and then kind.

    Each has its ``start`` and ``end`` in code points, its ``kind`` as a position in ``KINDS``, and the
    number of distinct ``repositories`` and ``owners`` with the same value; nulls are not counted. A
    null or empty text has none. Repeated rows each give a row.
    """
    matches = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.col(repository).alias("repository"),
        F.col(owner).alias("owner"), "text",
        *[_matches(kind, F.col("text")).alias(f"is_{kind}") for kind in PATTERNS])
    texts = stored(matches.select("row", "doc_id", "repository", "owner", F.concat(
        *[_pieces(kind, F.col(f"is_{kind}"), F.col("text")) for kind in PATTERNS]).alias("pieces")),
        "secret-candidates")
    found = _candidates(texts)
    # Stored, so that the join sees its size, and may split a key that stands in many texts.
    spread = stored(found.groupBy("key").agg(F.count_distinct("repository").alias("repositories"),
                                             F.count_distinct("owner").alias("owners")), "secret-owners")
    secrets = found.join(spread, "key").select("row", F.struct(
        "pattern", "length", "value_length", "end", "repositories", "owners").alias("candidate"))
    secrets = secrets.select("row", F.explode(_findings(F.col("candidate"))).alias("secret"))
    by_row = secrets.groupBy("row").agg(F.sort_array(F.collect_set("secret")).alias("secrets"))
    return texts.select("row", "doc_id").join(by_row, "row", "left").select(
        "doc_id", F.coalesce("secrets", F.array()).alias("secrets"))


def _written(secrets: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def run_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of all documents, with a digest of those that do not depend on their owners."""
    found = find_secrets(read_table(spark, source_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"] < len(BASE_KINDS))

    def count(kind: str) -> Column:
        own = F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))
        return F.size(own).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"),
                        _written(F.col("secrets")).alias("spans"))
