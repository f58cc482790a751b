"""Find and remove benchmark passages in training documents.

Every run of ``window`` words of a benchmark item is a window.  Document windows are
looked up by hash in the set of benchmark windows; only documents with a hit are read
again, to compare the words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiolens.llm.ids import BROADCAST_IDS, without_ids
from regiolens.operators.relational import broadcast_if_small
from regiolens.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words are runs of ASCII letters, digits and any character beyond ASCII.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def word_list(text: Column) -> Column:
    """Words of a text with A-Z in lower case; an empty list for null."""
    words = F.array_remove(F.split(F.translate(text, UPPER, LOWER), f"{GAP}+"), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def _runs(items: Column, length: Column) -> Column:
    """Start positions (from 1) of all runs of ``length`` items."""
    last = F.size(items) - length + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct ``item, length, passage, key`` of all windows; an item of fewer words is one window."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), word_list(F.col(text_col)).alias("words"))
    sized = items.filter(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    placed = sized.select("item", "words", "length", F.explode(_runs(F.col("words"), F.col("length"))).alias("start"))
    run = F.slice("words", F.col("start"), F.col("length"))
    return placed.select(
        "item", "length", F.array_join(run, " ").alias("passage"),
        F.xxhash64(F.transform(run, lambda w: F.xxhash64(w))).alias("key"),
    ).distinct()


def _run_hashes(length: int) -> Column:
    """Hash of each run of ``length`` words, from the words' ``hashes``."""
    return F.transform(_runs(F.col("hashes"), F.lit(length)), lambda start: F.xxhash64(F.slice("hashes", start, length)))


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
) -> DataFrame:
    """Benchmark windows in each document, compared word by word.

    Returns one row per ``id_col`` (which must be unique): ``n_words``, ``hit_words``
    (positions from 1 of all words inside an occurrence of a window) and ``items`` (ids,
    as sorted strings, of the items with an occurring window).  Both lists are empty for a
    clean document, a null text has no words, and an empty benchmark leaves all documents clean.
    """
    windows = materialize(benchmark_windows(benchmark, item_col, item_text_col, window), "benchmark_windows")
    keys = broadcast_if_small(windows.select("key").distinct(), BROADCAST_IDS)
    lengths = [row[0] for row in windows.select("length").distinct().orderBy("length").collect()]

    words = docs.select(F.col(id_col).alias("id"), word_list(F.col(text_col)).alias("words"))
    hashed = words.select("id", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    # The first entry of each list holds the number of words, so that one pass gives counts and hits.
    looked_up = None
    for length in lengths or [window]:
        runs = _run_hashes(length)
        entries = hashed.select(
            "id", F.lit(length).alias("length"),
            F.posexplode(F.concat(F.array(F.size("hashes").cast("bigint")), runs)).alias("start", "entry"),
        )
        looked_up = entries if looked_up is None else looked_up.unionByName(entries)
    is_window = (F.col("entry") == F.col("key")) & (F.col("start") > 0)
    hits = (
        looked_up.join(keys.withColumn("known", F.lit(True)), is_window, "left")
        .filter("known OR start = 0")
        .groupBy("id").agg(
            F.max(F.when(F.col("start") == 0, F.col("entry"))).alias("n_words"),
            F.collect_list(F.when(F.col("start") > 0, F.struct("start", "length"))).alias("runs"),
        )
    )
    hits = materialize(hits, "benchmark_hits")
    located = hits.filter(F.size("runs") > 0).select("id", "runs")
    # Ids are few bytes each; sending them out keeps the texts from being shuffled.
    texts = words.join(broadcast_if_small(located.select("id"), BROADCAST_IDS), "id", "left_semi")
    verified = (
        texts.join(located, "id")
        .select("id", "words", F.explode("runs").alias("run"))
        .select("id", "run", F.array_join(F.slice("words", F.col("run.start"), F.col("run.length")), " ").alias("passage"))
        .join(windows.select("item", "passage"), "passage")
        .groupBy("id").agg(F.collect_set("run").alias("runs"), F.collect_set("item").alias("items"))
    )
    covered = F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["start"] + r["length"] - 1)))
    found = verified.select("id", F.array_distinct(covered).alias("hit_words"), F.array_sort("items").alias("items"))
    return hits.select("id", "n_words").join(found, "id", "left").select(
        F.col("id").alias(id_col), "n_words",
        F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_words(text: Column, positions: Column) -> Column:
    """``text`` less the words at ``positions`` (from 1) and the characters that follow each of them."""
    pieces = F.regexp_extract_all(text, F.lit(f"(?:^{GAP}+)?{LETTER}+{GAP}*"), F.lit(0))
    return F.array_join(F.filter(pieces, lambda _, i: ~F.array_contains(positions, i + 1)), "")


def decontaminate(docs: DataFrame, benchmark: DataFrame, drop: str = "documents", **columns) -> DataFrame:
    """``docs`` without contaminated documents, or (``drop="spans"``) without the benchmark words in them.

    ``columns`` are the column names and the window of :func:`find_passages`.  Ids may be missing or repeated: rows are told
    apart by a hash of id and text.
    """
    if drop not in ("documents", "spans"):
        raise ValueError(f"drop must be 'documents' or 'spans', not {drop!r}")
    id_col, text_col = columns.get("id_col", "doc_id"), columns.get("text_col", "text")
    keyed = docs.withColumn("__row", F.xxhash64(id_col, text_col))
    found = find_passages(keyed, benchmark, **columns | {"id_col": "__row"}).filter(F.size("hit_words") > 0)
    if drop == "documents":
        return without_ids(keyed, found.select("__row")).select(docs.columns)
    spans = found.select("__row", F.col("hit_words").alias("__hit_words"))
    clean = F.col("__hit_words").isNull()
    cut = F.when(clean, F.col(text_col)).otherwise(without_words(F.col(text_col), F.col("__hit_words")))
    return keyed.join(spans, "__row", "left").withColumn(text_col, cut).select(docs.columns)
