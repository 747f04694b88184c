"""Removes lines that repeat an earlier line of the corpus, exactly or but for one character."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import bounded, materialized

#: Shorter lines are left alone: they recur in unrelated texts.
MIN_CHARS = 10
#: From this length on, a line also repeats another that differs by one inserted, deleted or
#: replaced character.
MIN_NEAR_CHARS = 20
#: A line is compared in at most 64 segments of at least this many characters.
SEGMENT_CHARS = 32


def dedup_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, without the lines that an earlier line makes redundant.

    Lines are ordered by `key` (null first) and place. A line goes if it equals an earlier one, or
    lies within one edit of an earlier one; that one counts even where it goes itself. Lines below
    the length limits stay. Near lines are found through their deletion neighbourhood: lines that
    differ by one character become equal once that character is taken out of both, or out of one.

    A null text stays null, and a text without removed lines is unchanged, byte by byte. Rows equal
    in key and text count as one document, so they keep the same lines.
    """
    lines = _lines(documents, key, text)
    half_keys = F.when(F.col("n") >= MIN_NEAR_CHARS, _half_keys(F.col("line"), F.col("n")))
    seen = materialized(lines.select("at", "id", half_keys.alias("halves")))
    firsts = seen.groupBy("id").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n_seen"))
    firsts = materialized(firsts)
    near = materialized(_near_repeats(lines, seen, firsts))

    repeated = firsts.where("n_seen > 1").select("id", "first")
    exact = seen.select("at", "id").join(repeated, "id").where(F.col("at") != F.col("first")).select("at")
    removed = exact.unionByName(seen.select("at", "id").join(near, "id", "left_semi").select("at"))
    by_document = removed.groupBy("at.key", "at.content").agg(F.collect_set("at.line").alias("lines")).alias("r")

    own = documents.alias("d")
    value = F.col(f"d.`{text}`")
    same = F.col(f"d.`{key}`").eqNullSafe(F.col("r.key")) & (F.xxhash64(value) == F.col("r.content"))
    # A text is split once, as the only element of a list, and its lines are picked by place.
    cleaned = F.transform(F.array(F.split(value, "\n")), lambda lines: _without(lines, F.col("r.lines")))[0]
    cleaned = F.when(F.col("r.lines").isNull(), value).otherwise(cleaned)
    columns = [(cleaned if c == text else F.col(f"d.`{c}`")).alias(c) for c in documents.columns]
    return own.join(by_document, same, "left").select(*columns)


def _without(lines: Column, places: Column) -> Column:
    """The text of `lines` but for those at `places`."""
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
    return F.array_join(F.transform(kept, lambda place: lines[place]), "\n")


def _lines(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Every line that may be removed: its place `at`, a 128-bit `id` of its text, the text and its length."""
    content = F.xxhash64(F.col(text)).alias("content")
    exploded = documents.select(F.col(key).alias("key"), content, F.posexplode(F.split(F.col(text), "\n")).alias("place", "line"))
    return exploded.select(
        F.struct("key", "content", F.col("place").alias("line")).alias("at"),
        F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")).alias("id"),
        "line",
        F.length("line").alias("n"),
    ).where(F.col("n") >= MIN_CHARS)


def _half_keys(line: Column, n: Column) -> Column:
    """Hashes of a line's beginning and end, such that one edit leaves one of the two as it was.

    Their length follows the line's length in steps of 16; a line at a step also takes the shorter
    ones, for partners that lack a character.
    """

    def keys(step: Column) -> Column:
        size = (step * 8).cast("int")
        return F.array(
            F.xxhash64(F.lit("start"), step, F.substr(line, F.lit(1), size)),
            F.xxhash64(F.lit("end"), step, F.substr(line, n - size + 1, size)),
        )

    step = F.floor(n / 16)
    return F.when(n % 16 == 0, F.concat(keys(step), keys(step - 1))).otherwise(keys(step))


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` occurs with more than one line."""
    groups = rows.groupBy(key).agg(F.min("id.a").alias("low"), F.max("id.a").alias("high"))
    return rows.join(groups.where("low != high").select(key), key, "left_semi")


def _near_repeats(lines: DataFrame, seen: DataFrame, firsts: DataFrame) -> DataFrame:
    """Ids of the lines within one edit of a line that occurs earlier."""
    halves = seen.where(F.col("halves").isNotNull()).select("id", F.explode("halves").alias("half"))
    similar = bounded(_shared(halves, "half").select("id").distinct())
    texts = lines.join(similar, "id", "left_semi").groupBy("id").agg(F.first("line").alias("line"), F.first("n").alias("n"))

    # Lines that agree but for one segment share the hash of the rest. `longer` is 1 where a line
    # takes part as the one with a character more.
    roles = materialized(texts).withColumn("longer", F.explode(F.array(F.lit(0), F.lit(1))))
    roles = roles.withColumn("size", F.greatest(F.lit(SEGMENT_CHARS), F.ceil((F.col("n") - F.col("longer")) / 64)).cast("int"))
    last = F.floor((F.col("n") - F.col("longer") - 1) / F.col("size")).cast("int")
    places = roles.withColumn("segment", F.explode(F.sequence(F.lit(0), last)))
    start, width = F.col("segment") * F.col("size"), F.col("size") + F.col("longer")
    rest = F.xxhash64(
        F.col("n") - F.col("longer"),
        "segment",
        F.substr("line", F.lit(1), start),
        F.substr("line", start + width + 1, F.greatest(F.col("n") - start - width, F.lit(0))),
    )
    parts = places.select("id", "longer", rest.alias("rest"), F.substr("line", start + 1, width).alias("part"))
    parts = materialized(_shared(parts, "rest")).join(firsts.select("id", "first"), "id")

    # The deletion neighbourhood of each segment. A replaced character leaves two equal variants
    # at its place; a missing one makes a variant of the longer segment equal the shorter.
    cut = F.transform(
        F.sequence(F.lit(1), F.length("part")),
        lambda i: F.struct(
            F.when(F.col("longer") == 0, i).otherwise(0).alias("place"),
            F.concat(F.substr("part", F.lit(1), i - 1), F.substr("part", i + 1, F.length("part"))).alias("left"),
        ),
    )
    whole = F.array(F.struct(F.lit(0).alias("place"), F.col("part").alias("left")))
    variants = parts.select(
        "id", "first", "longer", "rest", "part", F.explode(F.when(F.col("longer") == 0, F.concat(cut, whole)).otherwise(cut)).alias("variant")
    ).withColumn("variant", F.xxhash64("rest", "variant.place", "variant.left"))
    # Replacements pair lines of equal length, deletions (place 0) a shorter with a longer one.
    variants = variants.select("*", F.struct("first", "part").alias("own"))
    earliest = variants.groupBy("variant").agg(
        F.min(F.when(F.col("longer") == 0, F.col("own"))).alias("short"), F.min(F.when(F.col("longer") == 1, F.col("own"))).alias("long")
    )
    partner = F.when(F.col("longer") == 1, F.col("short")).otherwise(F.coalesce("long", "short"))
    pairs = variants.join(earliest, "variant").withColumn("partner", partner)
    is_near = F.levenshtein("part", "partner.part") == 1
    return pairs.where((F.col("partner.first") < F.col("first")) & is_near).select("id").distinct()
