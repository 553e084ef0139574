"""Recurring lines: a fixed-depth template tree over token count and leading tokens.

Lines are parsed sentence by sentence, so a passage is also found where it stands inside other text.
A sentence's path is its token count, its leading tokens and then its remaining tokens in three fields.
Tokens with digits are variables anywhere; besides them one field may vary freely, so a sentence has three
paths, each with another field left open. A path that enough different texts share is a template.
A long passage needs no variation to be told from chance: it recurs once two different texts hold it word for word.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow.llm.common import saved

_MARKS = ("\n", ". ", "! ", "? ")  # a sentence starts behind a line's end, and behind a sentence's end within a line
_CUT = "\x01"


def sentences(text):
    """The sentences of every line, each with the space or line end behind it."""
    marked = F.col(text)
    for mark in _MARKS:
        marked = F.replace(marked, F.lit(mark), F.lit(mark + _CUT))
    # Plain replacing is several times faster than an expression that looks behind, which serves texts that hold the cut itself.
    return F.when(F.contains(text, F.lit(_CUT)), F.split(text, r"(?<=\n|[.!?] )")).otherwise(F.split(marked, _CUT))


def lines_of(docs: DataFrame, text: str, lead: int, min_tokens: int) -> DataFrame:
    """One row per sentence with words: its text's hash ``content``, sentence number ``at``, ``k`` (the same without blank ones), ``n`` tokens and ``exact``, their hash.

    Sentences of ``min_tokens`` or more, not mostly variables, also have a ``node`` (count and leading tokens). ``fields`` are hashes of three parts of the other tokens.
    """
    numbered = F.transform(sentences(text), lambda line, at: F.struct(at.alias("at"), line.alias("line")))
    line, rare = F.col("line"), "\t\r\x0b\x0c"  # white space besides blanks and line ends
    spaced = reduce(or_, [F.contains(text, F.lit(c)) for c in rare])
    lines = F.filter(numbered, lambda s: s["line"].rlike("[^ \t-\r]"))
    # What belongs to the text is made below the generator, once a text and not once a sentence. An outer one, as the
    # optimizer has the input of others made twice, to leave out empty ones first.
    rows = docs.select(F.xxhash64(text).alias("content"), spaced.alias("spaced"), lines.alias("lines"))
    rows = rows.select("content", "spaced", F.posexplode_outer("lines").alias("k", "s")).where("k is not null").select("content", "spaced", "k", "s.*")
    blank = lambda x: F.when(F.col("spaced"), F.translate(x, f"\n{rare}", " " * 5)).otherwise(F.replace(x, F.lit("\n"), F.lit(" ")))
    words = lambda x: F.array_remove(F.split(blank(x), " "), "")
    masked = F.regexp_replace("line", r"(?<!\S)[^\s\d]*+\d\S*", "<*>")
    rows = rows.withColumn("words", words(line)).withColumn("tokens", F.when(line.rlike("[0-9]"), words(masked)).otherwise(F.col("words")))

    step = F.greatest(F.ceil((F.col("n") - lead) / 3).cast("int"), F.lit(0))
    fields = F.array(*[F.hash(F.slice("tokens", F.lit(lead + 1) + step * k, step)) for k in range(3)])
    fixed = (F.col("n") >= min_tokens) & (2 * F.size(F.array_remove("tokens", "<*>")) >= F.col("n"))
    return (rows.withColumn("n", F.size("tokens"))
            .select("content", "at", "k", "n", F.xxhash64("words").alias("exact"), F.when(fixed, F.xxhash64("n", F.slice("tokens", 1, lead))).alias("node"), fields.alias("fields")))


def repeated_passages(lines: DataFrame, min_words: int) -> DataFrame:
    """``content`` and ``ats``: the sentences of passages that two different texts hold word for word.

    A passage is a run of consecutive sentences of ``min_words`` or more in total. The shortest such runs
    from each sentence on, and up to each sentence, together cover every longer one.
    """
    def shared(rows: DataFrame, key: str) -> DataFrame:
        held = rows.groupBy(key).agg(F.min("content").alias("one"), F.max("content").alias("other"))
        return saved(held.where("one <> other").select(key), "passages")

    alike = (lines.select("content", "at", "k", "n", "exact").join(shared(lines, "exact"), "exact", "left_semi")
             .groupBy("content").agg(F.collect_set(F.struct("k", "at", "n", "exact")).alias("s"))
             .where(F.aggregate("s", F.lit(0), lambda words, x: words + x["n"]) >= min_words).select("content", F.inline("s")))
    run = Window.partitionBy("content", "run")
    ahead, behind = run.orderBy("start").rangeBetween(0, min_words - 1), run.orderBy("end").rangeBetween(1 - min_words, 0)
    part = lambda over: F.struct(F.sum("n").over(over).alias("words"), F.collect_list(F.struct("at", "exact")).over(over).alias("s"))
    long = (alike.withColumn("run", F.col("k") - F.row_number().over(Window.partitionBy("content").orderBy("k")))
            .withColumn("all", F.sum("n").over(run)).where(F.col("all") >= min_words))
    runs = saved(long.withColumn("end", F.sum("n").over(run.orderBy("k"))).withColumn("start", F.col("end") - F.col("n"))
                 .select("content", part(ahead).alias("ahead"), part(behind).alias("behind"))
                 .select("content", F.inline(F.array("ahead", "behind"))).where(F.col("words") >= min_words)
                 .select("content", F.col("s.at").alias("ats"), F.xxhash64("s.exact").alias("passage")), "passages")
    return runs.join(shared(runs, "passage"), "passage", "left_semi").select("content", "ats")


def drop_template_lines(docs: DataFrame, min_texts: int = 3, min_tokens: int = 6, lead: int = 3, min_words: int = 50,
                        doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its id, ``n_sentences``, ``n_dropped`` and the ``text`` without sentences of recurring templates.

    A template recurs if ``min_texts`` different texts hold a sentence of it; exact copies of a document
    count once. Sentences of fewer than ``min_tokens`` tokens, or mostly of variables, fit too much and stay,
    unless they stand in a passage of ``min_words`` words or more that another text repeats word for word.
    A line that also holds other sentences keeps its end. A null text stays null with 0 sentences; repeated
    rows are treated alike; an empty table gives an empty result.
    """
    def shared(keys: DataFrame, key: str) -> DataFrame:
        return saved(keys.distinct().groupBy(key).count().where(F.col("count") >= min_texts).select(key), "templates")

    # Equal texts lose the same sentences, so a text's hash stands for all its copies until the last join.
    lines = saved(lines_of(docs, text, lead, min_tokens), "template-lines")
    passages = repeated_passages(lines, min_words)
    # Few nodes are shared by enough texts; only below those can a path be.
    lines = lines.where("node is not null")
    nodes = shared(lines.select("content", "node"), "node")
    paths = F.array(*[F.xxhash64("node", F.lit(k), *[F.col("fields")[i] for i in range(3) if i != k]) for k in range(3)])
    lines = saved(lines.select("content", "at", "node", "fields").join(nodes, "node", "left_semi").select("content", "at", paths.alias("paths")), "template-lines")
    recurring = shared(lines.select("content", F.explode("paths").alias("path")), "path")
    dropped = (lines.select("content", "at", F.explode("paths").alias("path")).join(recurring, "path", "left_semi")
               .select("content", F.array("at").alias("ats")).union(passages)
               .groupBy(F.col("content").alias("c")).agg(F.array_distinct(F.flatten(F.collect_set("ats"))).alias("gone")))
    dropped = saved(dropped, "dropped-sentences")  # joined as a plain scan, so that the many copies of one text can be split

    def without(part, at):
        inside = (at > 0) & ~F.get("parts", at - 1).endswith("\n")
        return F.when(~F.array_contains("gone", at), part).when(inside & part.endswith("\n"), "\n").otherwise("")

    return (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("body"), F.xxhash64(text).alias("content"))
            .join(dropped.hint("shuffle_hash"), F.col("content") == F.col("c"), "left")
            .withColumn("parts", sentences("body"))
            .select(F.col("id").alias(doc_id), F.coalesce(F.array_size("parts"), F.lit(0)).alias("n_sentences"),
                    F.coalesce(F.array_size("gone"), F.lit(0)).alias("n_dropped"),
                    F.when(F.col("gone").isNull(), F.col("body")).otherwise(F.array_join(F.transform("parts", without), "")).alias(text)))
