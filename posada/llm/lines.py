"""Lines repeated across documents, exactly or with one word or character edited."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posada.llm.common import stored

#: From this many words on, one edited word still makes a line a repeat.
EDIT_WORDS = 8
#: Lines of fewer words, such as those in scripts without spaces, are compared by characters: from
#: this many on, one edited character still makes a line a repeat.
EDIT_CHARACTERS = 16
#: What a blank line consists of, if of anything.
BLANKS = " \t\r"
#: Rows of line identities up to this count are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 500_000

_LINE = ["a", "b"]


def _word_count(line: Column) -> Column:
    """Words between single spaces, counted on bytes."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS)) == ""


def _lines(docs: DataFrame) -> DataFrame:
    """One row (doc_id, text_hash, pos, line, n_words, a, b) per line that is not blank; a, b identify its content."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")))
    rows = rows.filter(~_is_blank(F.col("col"))).select("doc_id", "text_hash", "pos", F.btrim("col").alias("line"))
    rows = rows.withColumn("n_words", _word_count(F.col("line")))
    return rows.withColumns({"a": F.xxhash64("line"), "b": F.xxhash64(F.lit(1), "line")})


def _ends(words: Column) -> list[Column]:
    """Hashes of about the first and the last half of a line; null in lines too short for edits.

    One edit leaves the first or the last half as it is.  Halves of words are rounded down to a
    power of two, that of the line and that of a line with one word more, so that lines whose counts
    differ by one have a length in common.  Halves of characters are hashed with the length of the
    shorter line of a pair, which is that of the line or one less.
    """
    def end(count: Column, side: int):
        part = F.call_function("substring_index", F.col("line"), F.lit(" "), count * side)
        return F.xxhash64(F.lit(side), part)

    half = lambda count: F.pow(F.lit(2), F.floor(F.log2(count) - 1)).cast("int")
    more = F.when(half(words + 1) > half(words), half(words + 1))
    by_words = [end(half(words), side) for side in (1, -1)] + [F.when(more.isNotNull(), end(more, side)) for side in (1, -1)]
    by_characters = []
    for less in (0, 1):
        least = F.char_length("line") - less
        for side, part in ((2, F.left), (-2, F.right)):
            found = F.xxhash64(F.lit(side), least, part(F.col("line"), F.floor(least / 2).cast("int")))
            by_characters.append(F.when(least >= EDIT_CHARACTERS, found))
    return [F.when(words >= EDIT_WORDS, w).otherwise(c) for w, c in zip(by_words, by_characters)]


def different_lines(docs: DataFrame) -> DataFrame:
    """Every different line once: its identity, word count, end hashes and earliest place."""
    lines = _lines(docs)
    lines = lines.withColumn("ends", F.array(*_ends(F.col("n_words"))))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash", "pos")
    return lines.groupBy(*_LINE, "n_words", "ends").agg(F.min(place).alias("place"))


def _sent(rows: DataFrame) -> DataFrame:
    """``rows`` marked for sending to every task if they are at most :data:`BROADCAST_ROWS`."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _candidates(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines that share their first or last half with another line, with their words.

    Where ``by_word`` is false, the characters of the line stand for its words.
    """
    ends = lines.select(*_LINE, "place", F.explode("ends").alias("end")).filter("end IS NOT NULL")
    shared = ends.groupBy("end").agg(F.count("*").alias("n")).filter("n > 1")
    found = stored(ends.join(shared, "end", "left_semi").select(*_LINE, "place").distinct(), "lines")
    at = (F.col("l.a") == F.col("f.a")) & (F.col("l.b") == F.col("f.b")) & \
        F.col("l.doc_id").eqNullSafe(F.col("f.place.doc_id")) & \
        (F.col("l.text_hash") == F.col("f.place.text_hash")) & (F.col("l.pos") == F.col("f.place.pos"))
    texts = _lines(docs).alias("l").join(_sent(found).alias("f"), at).select(
        "l.a", "l.b", "f.place", "l.line", (F.col("l.n_words") >= EDIT_WORDS).alias("by_word"))
    words = F.when(F.col("by_word"), F.split("line", " ")).otherwise(F.split("line", ""))
    return stored(texts.dropDuplicates(_LINE).withColumn("words", words).drop("line"), "lines")


def _variants(candidates: DataFrame) -> DataFrame:
    """Each line, and the line without each one of its words, as a row with a hashed key (x, y).

    A sequence is hashed as the sum of hashes of its words with their places, so that every
    variant follows from running sums in one pass over the line.  Where ``open`` is true the gap
    stays open: two lines with such a key in common differ in the word at the gap only.
    Otherwise it is closed, which gives the key of a line that lacks the word altogether.
    ``gap`` is the place of the word left out, -1 for the whole line.
    """
    words = candidates.select(*_LINE, "by_word", F.posexplode("words").alias("i", "word"))
    line = Window.partitionBy(*_LINE)
    before = line.orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    sums, opened, closed, whole = {}, [], [], []
    for salt, n in enumerate(("x", "y")):
        part = lambda place: F.xxhash64(F.lit(salt), "by_word", "word", place).bitwiseAND((1 << 40) - 1)
        words = words.withColumns({f"{n}0": part(F.col("i")), f"{n}1": part(F.col("i") - 1)})
        sums |= {f"{n}_all": F.sum(f"{n}0").over(line), f"{n}_moved": F.sum(f"{n}1").over(line),
                 f"{n}_left": F.coalesce(F.sum(F.col(f"{n}0") - F.col(f"{n}1")).over(before), F.lit(0))}
        opened.append((F.col(f"{n}_all") - F.col(f"{n}0")).alias(n))
        closed.append((-(F.col(f"{n}_left") + F.col(f"{n}_moved") - F.col(f"{n}1"))).alias(n))
        whole.append((-F.col(f"{n}_all")).alias(n))
    key = lambda is_open, gap, xy: F.struct(F.lit(is_open).alias("open"), gap.alias("gap"), *xy)
    keys = F.array(key(True, F.col("i"), opened), key(False, F.col("i"), closed),
                   F.when(F.col("i") == 0, key(False, F.lit(-1), whole)))
    rows = words.withColumns(sums).select(*_LINE, F.explode(keys).alias("key")).filter("key IS NOT NULL")
    return rows.select(*_LINE, "key.*")


def _without(words: Column, gap: Column) -> Column:
    """The words without that at place ``gap``, or all of them where it is -1."""
    return F.when(gap < 0, words).otherwise(F.concat(F.slice(words, 1, gap), F.slice(words, gap + 2, F.size(words))))


def edited_repeats(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The (a, b) of every line that an earlier different line equals but for one word or character.

    Lines of fewer than :data:`EDIT_WORDS` words are compared with each other by characters, which
    then stand for words in what follows.  The word may be changed, added or left out.  Keys with an
    open gap link a line to the earliest line that has the key; the others link a whole line and
    those that have one word more, each to the earliest of the other kind.  So no group is paired
    with itself, and every link is checked on the words.
    """
    candidates = _candidates(docs, lines)
    variants = _variants(candidates)
    shared = stored(variants.groupBy("x", "y").agg(F.count("*").alias("n")).filter("n > 1").drop("n"), "lines")
    variants = stored(variants.join(_sent(shared), ["x", "y"], "left_semi").join(
        candidates.select(*_LINE, "place"), _LINE), "lines")
    is_whole = F.col("gap") < 0
    least = lambda which: F.min(F.when(which, F.struct("place", "gap", *_LINE)))
    firsts = stored(variants.groupBy("x", "y").agg(least(is_whole).alias("whole"), least(~is_whole).alias("part")), "lines")
    linked = variants.join(firsts, ["x", "y"]).withColumn(
        "other", F.when(is_whole | F.col("open"), F.col("part")).otherwise(F.col("whole"))).filter("other.place < place")
    linked = linked.select(*_LINE, "gap", F.col("other.a").alias("oa"), F.col("other.b").alias("ob"),
                           F.col("other.gap").alias("ogap"))
    mine, theirs = candidates.select(*_LINE, "words"), candidates.select(
        F.col("a").alias("oa"), F.col("b").alias("ob"), F.col("words").alias("others"))
    checked = linked.join(mine, _LINE).join(theirs, ["oa", "ob"]).filter(
        _without(F.col("words"), F.col("gap")) == _without(F.col("others"), F.col("ogap")))
    return checked.select(*_LINE).distinct()


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every line that repeats an earlier one taken out of its text.

    Lines are compared without outer spaces.  A line also repeats an earlier one when they differ
    in one word and both have at least :data:`EDIT_WORDS` words, or in one character when both have
    fewer words but at least :data:`EDIT_CHARACTERS` characters.  Earlier means a lesser doc_id (null
    last), then text hash, then place in the text; a line is dropped even when that earlier line is
    dropped too.  Blank lines stay, unless all others of their text go: the text of a document that
    repeats others throughout becomes empty.  Null stays null, and repeated rows get the same text.
    ``n_chars``, where there is such a column, follows the text.  All rows and columns are kept.
    """
    lines = stored(different_lines(docs), "lines")
    kept = lines.join(edited_repeats(docs, lines), _LINE, "left_anti")
    kept = kept.groupBy(F.col("place.doc_id").alias("kept_id"), F.col("place.text_hash").alias("kept_hash")).agg(
        F.collect_list("place.pos").alias("kept_lines"))
    parts = F.split("doc.text", "\n")
    blank = F.filter(F.transform(parts, lambda part, i: F.when(_is_blank(part), i)), lambda i: i.isNotNull())
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    rows = rows.withColumns({"parts": parts, "blank": blank, "text_hash": F.xxhash64("doc.text")})
    rows = rows.join(kept, F.col("doc.doc_id").eqNullSafe(F.col("kept_id")) &
                     (F.col("text_hash") == F.col("kept_hash")), "left")
    stay = F.array_sort(F.concat("blank", F.coalesce("kept_lines", F.array().cast("array<int>"))))
    emptied = F.col("kept_lines").isNull() & (F.size("blank") < F.size("parts"))
    text = F.when(emptied & F.col("doc.text").isNotNull(), "").when(
        F.col("doc.text").isNotNull(), F.array_join(F.transform(stay, lambda i: F.get("parts", i)), "\n"))
    rows = rows.select("doc", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return rows.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
