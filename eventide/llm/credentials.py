"""Finding and masking secrets in texts, with Spark's own functions only.

Passwords, access keys and long hex strings are reported wherever they stand.
Other parts of a credential (a key or user name, a bare random string, the
address of a service) prove little alone: they are reported only if the parts
that complete them lie close by in the same text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import ROW, read_table, saved, with_row_key


class Kind(NamedTuple):
    """A kind of finding: its pattern, what it is a part of, and when it counts."""

    pattern: str
    role: str
    value_group: int = 0
    min_length: int = 1
    needs: tuple[str, ...] = ()


# In the order in which findings at the same place are listed.
KINDS = {
    "assign": Kind(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                   "secret", 2, 6),
    "access": Kind(r"AKIA[A-Z0-9]+", "identifier", 0, 20),
    "hex": Kind(r"[0-9a-f]{24,}", "secret"),
    "key_id": Kind(r"""(?i:\b(access_?key_?id|key_?id|client_?id|user_?name|user))["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9._@-]+)""", "identifier", 2, 4, ("secret",)),
    "bare": Kind(r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])"
                 r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", "secret", needs=("identifier",)),
    "endpoint": Kind(r"""\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+""", "endpoint", needs=("identifier", "secret")),
}
STRONG = [name for name, kind in KINDS.items() if not kind.needs]
# Parts of one credential start at most so many characters apart.
SCOPE = 300
MASK = "[SECRET]"


def matches(docs: DataFrame, text: str) -> DataFrame:
    """``ROW``, ``kind``, ``start`` and ``end`` of every match that is long enough.

    Splitting at a pattern gives the text between its matches; running sums of
    the lengths give their places, in code points.
    """
    def lengths(parts: Column) -> Column:
        return F.transform(parts, F.length)

    def found(kind: Kind) -> Column:
        pattern = F.lit(kind.pattern)
        return F.when(F.col(text).rlike(kind.pattern), F.arrays_zip(
            lengths(F.split(text, kind.pattern, -1)).alias("gap"),
            lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("size"),
            lengths(F.regexp_extract_all(text, pattern, F.lit(kind.value_group))).alias("value")))

    kinds = F.map_from_arrays(F.array(*map(F.lit, KINDS)), F.array(*map(found, KINDS.values())))
    minimum = F.create_map(*(F.lit(v) for name, kind in KINDS.items() for v in (name, kind.min_length)))
    per_kind = (docs.select(*ROW, F.explode(kinds).alias("kind", "parts")).where(F.col("parts").isNotNull())
                .dropDuplicates([*ROW, "kind"]))
    before = Window.partitionBy(*ROW, "kind").orderBy("pos")
    return (per_kind.select(*ROW, "kind", F.posexplode("parts").alias("pos", "part"))
            .select(*ROW, "kind", "part.*", F.sum(F.col("part.gap") + F.coalesce("part.size", F.lit(0)))
                    .over(before).alias("end"))
            .where(F.col("value") >= minimum[F.col("kind")])
            .select(*ROW, "kind", (F.col("end") - F.col("size")).alias("start"), "end"))


def linked(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The strong ``spans``, and the weak ones whose complementary parts are near.

    An interval join: texts are cut into stretches of ``scope`` characters, and
    each weak part meets those of every role in its own and the adjacent
    stretches.  Matches of a kind don't overlap, so a stretch holds few.  Parts
    that overlap are the same string twice and don't complete each other.
    """
    roles = F.create_map(*(F.lit(v) for name, kind in KINDS.items() for v in (name, kind.role)))
    needs = F.create_map(*(v for name, kind in KINDS.items() if kind.needs
                           for v in (F.lit(name), F.array(*map(F.lit, kind.needs)))))
    stretch = F.floor(F.col("start") / scope)
    parts = (spans.groupBy(*ROW, roles[F.col("kind")].alias("role"), stretch.alias("stretch"))
             .agg(F.collect_list(F.struct("start", "end")).alias("places")))
    weak = (spans.where(~F.col("kind").isin(STRONG))
            .withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1))))
    near = F.exists("places", lambda part: (F.abs(part["start"] - F.col("start")) <= scope)
                    & ((part["end"] <= F.col("start")) | (part["start"] >= F.col("end"))))
    complete = (weak.join(parts, [*ROW, "stretch"]).where(near)
                .groupBy(*ROW, "kind", "start", "end").agg(F.collect_set("role").alias("roles"))
                .where(F.size(F.array_except(needs[F.col("kind")], "roles")) == 0).drop("roles"))
    return spans.where(F.col("kind").isin(STRONG)).unionByName(complete)


def secret_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``ROW``, ``kind``, ``start``, ``end`` per secret in ``docs``.

    Places are code points, the end exclusive.  A null text is empty; rows that
    repeat are scanned once.
    """
    rows = with_row_key(docs.where(F.col(text).isNotNull()), key, text)
    return linked(saved(matches(rows, text), "secrets"))


def secret_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, counts, a digest of the strong findings and all ``spans`` per row.

    ``spans`` lists ``kind:start:end`` by start, then in the order of ``KINDS``;
    it is empty for a text without secrets.  Extra columns are ignored.
    """
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    label = F.concat_ws(":", "kind", "start", "end")
    per_row = secret_spans(docs, key, text).groupBy(*ROW).agg(
        F.sort_array(F.collect_list(F.struct("start", order.alias("order"), label.alias("label")))).alias("all"))
    rows = with_row_key(docs, key, text).select(key, *ROW).join(per_row, ROW, "left")
    spans = F.coalesce("all", F.expr("array()").cast(per_row.schema["all"].dataType))
    strong = F.filter(spans, lambda s: s["order"] <= len(STRONG))

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: s["label"]), ",")

    def count(name: str) -> Column:
        place = list(KINDS).index(name) + 1
        return F.size(F.filter(spans, lambda s: s["order"] == place)).cast("long").alias(f"n_{name}")

    return rows.select(key, *map(count, STRONG), F.sha2(listed(strong), 256).alias("base_sha256"), listed(spans).alias("spans"))


def without_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every secret replaced by a mask; all rows and columns stay."""
    spans = secret_spans(docs, key, text)
    along = Window.partitionBy(*ROW).orderBy("start", "end")
    reach = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    # Overlapping findings are masked as one.
    merged = (spans.withColumn("opens", (F.col("start") >= F.coalesce(reach, F.lit(0))).cast("int"))
              .withColumn("island", F.sum("opens").over(along))
              .groupBy(*ROW, "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))
              .groupBy(*ROW).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__spans")))
    masked = F.expr(f"""
        concat(array_join(transform(__spans, (s, i) -> concat(
                   substring(`{text}`, cast(if(i = 0, 0, __spans[i - 1].end) + 1 as int),
                             cast(s.start - if(i = 0, 0, __spans[i - 1].end) as int)), '{MASK}')), ''),
               substring(`{text}`, cast(element_at(__spans, -1).end + 1 as int)))""")
    return (with_row_key(docs, key, text).join(merged, ROW, "left")
            .withColumn(text, F.when(F.col("__spans").isNull(), F.col(text)).otherwise(masked))
            .select(*docs.columns))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the secrets found in it."""
    return secret_report(read_table(spark, base_dir, "documents"))
