"""Removal of passages of lines that other documents hold too."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.llm.bloom import ask, members_filter, repeats_filter
from fleetloom.operators.scratch import write_scratch
from fleetloom.session import read_table

#: A line of so many words counts as a passage of its own.
PASSAGE_WORDS = 50

# The shortest passages of a text: two lines with nothing but empty ones between, and each long line.
# The lambda binds the lines, so that a text is split once and not for each of them.
_PASSAGES = f"""
flatten(transform(array(filter(transform(split(text, '\n', -1), (l, i) -> named_struct('pos', i, 'line', l)), x -> x.line <> '')), lines -> concat(
    zip_with(slice(lines, 1, greatest(size(lines) - 1, 0)), slice(lines, 2, size(lines)), (a, b) ->
        named_struct('start', a.pos, 'end', b.pos, 'bytes', concat(a.line, repeat('\n', b.pos - a.pos), b.line))),
    transform(filter(lines, x -> octet_length(x.line) - octet_length(replace(x.line, ' ', '')) + 1 >= {PASSAGE_WORDS}), x ->
        named_struct('start', x.pos, 'end', x.pos, 'bytes', x.line)))))
"""
_LEFT = """
transform(array(split(text, '\n', -1)), lines ->
    array_join(transform(array_except(sequence(0, size(lines) - 1), gone), i -> lines[i]), '\n'))[0]
"""


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with each repeated passage kept only where it occurs first.

    A passage is two lines or more, or one line of 50 words or more. One of many lines occurs
    earlier only if each two lines that follow each other in it do, so it is enough to look
    for these pairs: a line goes if it is in a pair, or is a long line, whose very bytes occur
    earlier, in a document of lower id (null ids last) or further up in the same one. But where
    a repeated pair or long line occurs first, none of its lines goes, whatever else it is part
    of. So each two lines that stand one after the other in several places still do so in one.

    A Bloom filter of hashes tells most passages that occur once apart, before any is shuffled.
    Those that it lets through are counted exactly, so it has no effect on the result.

    Every row and column stays; only the text column changes, by whole lines. A null text
    stays null. Empty lines go only inside a passage. Rows that repeat id and text are
    treated alike, so such a repeated row keeps what the first keeps.
    """
    text, key = F.coalesce(F.col(text_column), F.lit("")), F.xxhash64(F.col(id_column), F.col(text_column))
    keyed = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id"), text.alias("text"), key.alias("key"))
    passages = keyed.select("id", "key", F.explode(F.expr(_PASSAGES)).alias("p")).select("id", "key", "p.*").withColumn("h", F.xxhash64("bytes"))
    maybe = ask(passages, "h", repeats_filter(passages.select("h"), "h"), "maybe").where("maybe")
    # A SHA-256 stands for the bytes, which are many times as long; 64-bit hashes are not enough to remove a passage.
    place = F.struct(F.col("id").isNull().alias("last"), "id", "key", "start", "end").alias("place")
    maybe = write_scratch(maybe.select(F.unhex(F.sha2("bytes", 256)).alias("digest"), place), "passages")
    firsts = write_scratch(maybe.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times"), "firsts")
    again = maybe.join(firsts, "digest").where("place <> first").select("place.*", F.lit(True).alias("again"))
    spans = again.unionByName(firsts.select("first.*", F.lit(False).alias("again"))).select(F.col("id").alias("cut_id"), "key", F.sequence("start", "end").alias("span"), "again")
    lines = [F.flatten(F.collect_set(F.when(F.col("again") == which, F.col("span")))) for which in (True, False)]
    gone = spans.groupBy("cut_id", "key").agg(F.array_except(*lines).alias("gone")).where(F.size("gone") > 0)
    gone = write_scratch(gone.withColumnRenamed("key", "cut_key"), "gone")
    # Documents that lose nothing do not shuffle, but for the few that the filter takes for others.
    asked = ask(keyed, "key", members_filter(gone, "cut_key"), "cut")
    cut = asked.where("cut").join(gone, (F.col("key") == F.col("cut_key")) & F.col("id").eqNullSafe(F.col("cut_id")), "left").withColumn("text", F.when(F.col("gone").isNull(), F.col(f"doc.`{text_column}`")).otherwise(F.expr(_LEFT)))
    return asked.where("NOT cut").select("doc.*").unionByName(cut.select(F.col("doc").withField(f"`{text_column}`", F.col("text")).alias("doc")).select("doc.*"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, each shared passage kept once."""
    return drop_repeated_lines(read_table(spark, base_dir, "documents"))
