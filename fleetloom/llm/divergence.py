"""How the vocabularies of sources differ, language by language.

Terms are counted in blocks: a task gathers postings of its documents until they fill a given number
of entries, and then hands them on as a run sorted by term. Runs are merged by term in Spark's shuffle,
which gives each term's frequencies in all sources at once.

The distance of two sources sums the difference of their term probabilities over the whole
vocabulary. Most terms are missing in a source and have its probability for a count of 0, so the
sum starts from these two constants, and only terms that occur correct it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetloom.operators.scratch import write_scratch
from fleetloom.session import read_table

#: Entries of the postings that a task holds before it hands them on.
MOST_ENTRIES = 1_000_000
#: A term belongs to a language's vocabulary if so many of its documents have it.
LEAST_DOCUMENTS = 30
#: Added to each count, so that no probability is zero.
PRIOR = 5
#: Probabilities are whole numbers of this part.
SCALE = 1_000_000_000
#: Terms of a source that are reported.
TOP_TERMS = 50
#: Bytes of a text that are cut into terms at a time.
PIECE_BYTES = 1 << 20

#: Frequencies that one shard has, about, and sources of one block of a shard.
SHARD_ROWS = 200_000
BLOCK_SOURCES = 256

# Letters A-Z lower-cased and every byte of a character outside ASCII; all else parts terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_RUN = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("times", pa.int64()), ("documents", pa.int64())])
_RUN_SQL = "lang string, source string, term string, times long, documents long"


def terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, in UTF-8 and piece by piece: runs of letters and of characters outside ASCII."""
    data, at = text.encode().translate(_TERM_BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def _run(postings: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    """One run: the postings by term, and a row without a term for each source."""
    for lang, source in postings:
        yield pa.RecordBatch.from_pylist([{"lang": lang, "source": source, "times": 0, "documents": 0}], _RUN)
    for (lang, source), (times, documents) in postings.items():
        found = sorted(times)
        for at in range(0, len(found), 1 << 16):
            part = found[at : at + (1 << 16)]
            columns = [[lang] * len(part), [source] * len(part), pa.array(part, pa.binary()).cast(pa.string()), [times[t] for t in part], [documents[t] for t in part]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) if isinstance(c, list) else c for c, f in zip(columns, _RUN)], schema=_RUN)


def _index(batches: Iterator[pa.RecordBatch], most_entries: int) -> Iterator[pa.RecordBatch]:
    postings = defaultdict(lambda: (Counter(), Counter()))
    entries = 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
            times, documents = postings[lang, source]
            entries -= len(times)
            own: set[bytes] = set()
            for piece in terms(text.as_py()):
                times.update(piece)
                own.update(piece)
            documents.update(own)
            entries += len(times)
            if entries >= most_entries:
                yield from _run(postings)
                postings.clear()
                entries = 0
    yield from _run(postings)


def term_frequencies(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_entries: int = MOST_ENTRIES) -> DataFrame:
    """``lang``, ``source``, ``term``, ``times``, and ``in_lang``: how often the whole language has the term.

    Only terms that ``least_documents`` documents of the language have. One row of each term is its
    ``first``. Each source also has a row with a null term, so that none is missing.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    runs = texts.mapInArrow(lambda b: _index(b, most_entries), _RUN_SQL).repartition("lang", "term")
    merged = runs.groupBy("lang", "term", "source").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))
    # The rows of a term are together already: neither the sums nor the window shuffles them again.
    term = Window.partitionBy("lang", "term")
    found = merged.select(
        "lang", "source", "term", "times",
        F.sum("times").over(term).alias("in_lang"),
        F.sum("documents").over(term).alias("documents"),
        (F.col("term").isNotNull() & (F.col("source") == F.min("source").over(term))).alias("first"),
    )
    return found.where((F.col("documents") >= least_documents) | F.col("term").isNull()).drop("documents")


def _probability(times: Column, total: str) -> Column:
    """The smoothed share in whole parts of ``SCALE``, exact for any count; 0 where no term is kept."""

    def share(whole: str, parts: str, of: str) -> Column:
        return F.call_function("div", (times + PRIOR).cast(whole) * F.lit(SCALE).cast(parts), (F.col(total) + F.col("vocabulary") * PRIOR).cast(of))

    # Only counts of billions need more than 64 bits.
    exact = F.when(times < (1 << 62) // SCALE, share("long", "long", "long")).otherwise(share("decimal(19,0)", "decimal(10,0)", "decimal(20,0)"))
    return F.when(F.col("vocabulary") > 0, exact + 1).otherwise(0)


def _distances(block: pd.DataFrame) -> pd.DataFrame:
    """For each two sources of a block, what one shard's terms add to their distance.

    ``base`` is a source's probability for a count of 0. A row without a term names a source that may have none here.
    """
    sources, first, which = np.unique(block["source"].to_numpy(), return_index=True, return_inverse=True)
    base, own_block = block["base"].to_numpy(np.int64)[first], block["own"].to_numpy()[first]
    has = block["term"].notna().to_numpy()
    term, names = pd.factorize(block["term"][has])
    which, p = which[has], block["p"][has].to_numpy(np.int64)
    # The first shard also brings what two sources without any term would differ by.
    vocabulary = int(block["vocabulary"].iloc[0]) if block["shard"].iloc[0] == 0 else 0
    total = vocabulary * np.abs(base[:, None] - base[None, :])
    for a in range(len(sources)):
        own, probability = which == a, np.full(len(names), base[a])
        probability[term[own]] = p[own]
        # Terms of a: put its probability there, beside the other source's for a count of 0.
        ordered = np.sort(p[own])
        sums = np.concatenate([[0], np.cumsum(ordered)])
        less = np.searchsorted(ordered, base)
        total[a] += base * (2 * less - len(ordered)) + sums[-1] - 2 * sums[less] - len(ordered) * np.abs(base - base[a])
        # Terms of the other source: then put its own probability there as well.
        np.add.at(total[a], which, np.abs(p - probability[term]) - np.abs(base[which] - probability[term]))
    # Two sources of one block meet in each pair of blocks with it; they count where it is paired with itself.
    a, b = block["pair"].iloc[0]["a"], block["pair"].iloc[0]["b"]
    rows, columns = np.nonzero(~np.eye(len(sources), dtype=bool) & ((own_block[:, None] != own_block[None, :]) | (a == b)))
    return pd.DataFrame({"lang": block["lang"].iloc[0], "source": sources[rows], "item": sources[columns], "value": total[rows, columns]})


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_entries: int = MOST_ENTRIES, shard_rows: int = SHARD_ROWS, block_sources: int = BLOCK_SOURCES) -> DataFrame:
    """How far each source's words are from those of other sources of its language, and which words set it apart.

    Reads ``lang``, ``source`` and ``text``; null counts as empty in each. Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``. In part ``pair`` an item is another source, and the value sums
    the difference of their term probabilities over all terms of the language. In part ``term`` an item is a term that
    the source has more often than its language, the value is by how much, and only the first 50 are listed. Equal
    values rank by item. A language without common terms has distances of 0 and no terms; an empty table gives no rows.
    """
    found = write_scratch(term_frequencies(docs, least_documents, most_entries), "frequencies")
    langs = found.groupBy("lang").agg(F.sum("times").alias("lang_total"), F.count_if("first").alias("vocabulary"), F.count_distinct("source").alias("sources"))
    sources = found.groupBy("lang", "source").agg(F.sum("times").alias("total")).join(langs, "lang")
    blocks = F.ceil(F.col("sources") / block_sources)
    sources = write_scratch(sources.select("*", _probability(F.lit(0), "total").alias("base"), blocks.alias("blocks"), F.pmod(F.xxhash64("source"), blocks).alias("own")), "sources")

    scored = found.where("term IS NOT NULL").join(sources, ["lang", "source"]).withColumn("p", _probability(F.col("times"), "total"))
    shards = found.count() // shard_rows + 1
    named = sources.select("*", F.lit(None).cast("string").alias("term"), F.lit(None).cast("long").alias("p"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    kept = ["lang", "source", "term", "p", "base", "vocabulary", "own", "blocks", "shard"]
    rows = scored.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int")).select(kept).unionByName(named.select(kept))
    pair = F.explode(F.expr("transform(sequence(0L, blocks - 1), b -> struct(least(b, own) AS a, greatest(b, own) AS b))"))
    parts = rows.select("*", pair.alias("pair")).groupBy("lang", "shard", "pair").applyInPandas(_distances, "lang string, source string, item string, value long")
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    above = F.col("p") - _probability(F.col("in_lang"), "lang_total")
    own_terms = scored.select("lang", "source", F.col("term").alias("item"), above.alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = [part.select("lang", "source", F.lit(name).alias("part"), "item", "value", rank) for name, part in (("pair", pairs), ("term", own_terms))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= TOP_TERMS))


def document_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """The divergence of all sources of ``documents``."""
    return source_divergence(read_table(spark, base_dir, "documents"))
