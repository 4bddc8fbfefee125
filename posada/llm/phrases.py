"""Phrases of two to four words that stand together more often than their parts would let expect.

Texts are cut into blocks of a bounded number of words.  Within a block, words bear numbers by their
rank in the whole corpus, so most pairs of neighbours lie in a few tiles of the table of all pairs:
those are counted in place, the others by sorting.  The frequent pairs are numbered in turn and take the
place of words to count phrases of three words, and these for phrases of four.  A phrase is counted only
where the two phrases within it are frequent.

Counts are added up in buckets, whose number grows with the corpus.  A block sends each bucket its different
pairs in one packed row and gets back the ids of the frequent ones, so most pairs, which are rare, take about two
bytes once, and no list of all words is sent around.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posada.llm.common import ascii_lower, ship, stored

#: Words of a block; a block ends with a piece of text.
BLOCK = 1 << 21
#: Width of a tile, and the part of its cells that must be hit for a tile to be counted in place.
TILE, DENSE = 1024, 1 / 16
#: Words of the corpus per bucket of phrases, which one task adds up at a time.
BUCKET = 3_000_000
#: Words of the longest phrase.
LONGEST = 4
#: Score of a phrase whose parts never stand apart.
FULL_SCORE = 1_000_000

_BREAK = re.compile("[.,;:!?\n-\r]+")

ship(__name__)


def shrunk(values: np.ndarray) -> bytes:
    """Numbers from -1 on in few bytes: the high bytes of small numbers are alike, so each place of a byte is kept apart."""
    planes = np.ascontiguousarray((values.astype(np.int64) + 1).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def restored(data: bytes | None) -> np.ndarray:
    """The numbers that :func:`shrunk` has packed; none for null."""
    if data is None:
        return np.empty(0, np.int64)
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, codec="zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(np.int64).reshape(size) - 1


def _blocks(docs: DataFrame) -> DataFrame:
    """Blocks as numbered words (``words``, -1 between pieces), and one row (block, lang, word, code, n) per word."""

    def of_batches(batches):
        serial, part = count(), TaskContext.get().partitionId() << 32
        numbers, texts, size = count(), [], 0
        # White space gives empty words, which -2 marks for removal.
        known = defaultdict(lambda: defaultdict(numbers.__next__, {"": -2, "\n": -1}))

        def block():
            words = np.concatenate(texts)
            times = np.bincount(words[words >= 0], minlength=1)
            name = part + next(serial)
            rows = [(lang, word, code) for lang, codes in known.items() for word, code in codes.items() if code >= 0]
            langs, forms, codes = zip(*rows) if rows else ((), (), ())
            blocks = pa.array([name] * (len(rows) + 1), pa.int64())
            return pa.RecordBatch.from_arrays(
                [blocks, pa.array([None, *langs], pa.string()), pa.array([None, *forms], pa.string()),
                 pa.array([None, *codes], pa.int64()), pa.array([None, *times[list(codes)].tolist()], pa.int64()),
                 pa.array([shrunk(words)] + [None] * len(rows), pa.binary())],
                ["block", "lang", "word", "code", "n", "words"])

        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                text, codes = ascii_lower(text.as_py() or ""), known[lang.as_py()]
                # A long text is taken in parts, which end where a piece ends.
                ends = [m.end() for m in _BREAK.finditer(text)] if len(text) > BLOCK else []
                low = 0
                for end in [e for i, e in enumerate(ends) if e // BLOCK != (ends[i - 1] if i else 0) // BLOCK] + [len(text)]:
                    words = _BREAK.sub(" \n ", text[low:end]).replace("\t", " ").split(" ")
                    words.append("\n")
                    found = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
                    texts.append(found[found != -2])
                    size, low = size + len(texts[-1]), end
                    if size >= BLOCK:
                        yield block()
                        known.clear()
                        numbers, texts, size = count(), [], 0
                        codes = known[lang.as_py()]
        if texts:
            yield block()

    rows = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    return rows.mapInArrow(of_batches, "block long, lang string, word string, code long, n long, words binary")


def pair_counts(first: np.ndarray, second: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each different ``first * width + second`` and how often it is there; all of ``second`` are below ``width``."""
    across = -(-width // TILE)
    tile = first // TILE * across + second // TILE
    hits = np.bincount(tile, minlength=1)
    codes, times = [], []
    for dense in np.flatnonzero(hits >= DENSE * TILE * TILE):
        inside = tile == dense
        cells = np.bincount(first[inside] % TILE * TILE + second[inside] % TILE)
        hit = np.flatnonzero(cells)
        codes.append((dense // across * TILE + hit // TILE) * width + dense % across * TILE + hit % TILE)
        times.append(cells[hit])
        first, second, tile = first[~inside], second[~inside], tile[~inside]
    sparse, n = np.unique(first * width + second, return_counts=True)
    return np.concatenate([*codes, sparse]), np.concatenate([*times, n])


def _ranks(codes: np.ndarray, known: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each code's rank among the ``known`` ones by their ids, or -1, and the ids by rank."""
    if not len(known):
        return np.full(len(codes), -1), ids
    rank = np.empty(len(ids), np.int64)
    rank[np.argsort(ids)] = np.arange(len(ids))
    order = np.argsort(known)
    at = order[np.minimum(np.searchsorted(known, codes, sorter=order), len(known) - 1)]
    return np.where(known[at] == codes, rank[at], -1), np.sort(ids)


def _rows(rows: int, **columns) -> pa.Table:
    """Rows of the one schema that all steps share; columns not given are null."""
    return pa.table([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in _SCHEMA], schema=_SCHEMA)


def _packed(blocks, buckets, starts: np.ndarray, first: np.ndarray, second: np.ndarray, values: np.ndarray) -> pa.Table:
    """One row per run of pairs that begins at one of ``starts``; ``first`` rises within a run."""
    runs = [slice(low, high) for low, high in zip(starts, [*starts[1:], len(first)])]
    return _rows(len(runs), block=blocks, bucket=buckets, firsts=[shrunk(np.diff(first[run], prepend=0)) for run in runs],
                 seconds=[shrunk(second[run]) for run in runs], values=[shrunk(values[run]) for run in runs])


def _unpacked(rows: pa.Table) -> tuple[np.ndarray, ...]:
    """The pairs that :func:`_packed` has put into rows, and the number of each pair's row."""
    first, second, values = ([restored(value.as_py()) for value in rows.column(c)] for c in ("firsts", "seconds", "values"))
    row = np.repeat(np.arange(len(first)), [len(run) for run in first])
    none = np.empty(0, np.int64)
    return *(np.concatenate([none, *side]) for side in (map(np.cumsum, first), second, values)), row


def _longer(block: pa.Table, known: pa.Table, buckets: int, last: bool) -> pa.Table:
    """Marks the places of a block's frequent phrases and counts the phrases that are one word longer, by bucket.

    The ids of a phrase's two parts add up to its bucket, so the second part is told by its quotient alone.
    """
    if not block.num_rows:
        return _rows(0)
    words, labels, word_ids, label_ids = (
        restored(block.column(c)[0].as_py()) for c in ("words", "labels", "word_ids", "label_ids"))
    first, second, ids, row = _unpacked(known)
    bucket = known.column("bucket").to_numpy()[row]
    ids = ids * buckets + bucket
    if len(word_ids):
        if not len(labels):
            labels, label_ids = words, word_ids
        width = len(word_ids)
        second = np.searchsorted(word_ids, second * buckets + (bucket - first) % buckets)
        whole = np.full(len(words), -1)
        whole[1:] = np.where((labels[:-1] >= 0) & (labels[1:] >= 0), labels[:-1] * width + words[1:], -1)
        labels, label_ids = _ranks(whole, np.searchsorted(label_ids, first) * width + second, ids)
        state = {"labels": labels, "label_ids": label_ids}
    else:
        words, word_ids = _ranks(words, first, ids)
        labels, label_ids, width, state = words, word_ids, max(1, len(word_ids)), {}
    # Where no frequent phrase stands, one gap is enough.
    used = labels >= 0
    used[:-1] |= labels[1:] >= 0
    kept = used | np.append(False, used[:-1])
    words, labels = np.where(used, words, -1)[kept], labels[kept]
    both = np.flatnonzero((labels[:-1] >= 0) & (labels[1:] >= 0))
    codes, n = pair_counts(labels[both], words[both + 1], width)
    order = np.argsort(codes, kind="stable")
    codes, n, name = codes[order], n[order], block.column("block")[0].as_py()
    first, second = label_ids[codes // width], word_ids[codes % width]
    bucket = (first + second) % buckets
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    counts = _packed([name] * len(found), found, starts, first[order], second[order] // buckets, n[order])
    if last:
        return counts
    state = {"words": words, "word_ids": word_ids} | ({"labels": labels, "label_ids": label_ids} if state else {})
    return pa.concat_tables([_rows(1, block=[name], **{c: [shrunk(values)] for c, values in state.items()}), counts])


_COUNTS = ("block long, bucket long, firsts binary, seconds binary, values binary, words binary, word_ids binary, labels binary, "
           "label_ids binary, id long, first long, second long, n long, lang string, word string")
_ARROW = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
_SCHEMA = pa.schema([(name, _ARROW[kind]) for name, kind in (field.split() for field in _COUNTS.split(", "))])


def _numbered(which: np.ndarray, n: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's phrase by its rank among the bucket's frequent ones, or -1; these phrases, and how often they are found."""
    total = np.bincount(which, n).astype(np.int64)
    often = np.argsort(-total, kind="stable")[:np.count_nonzero(total >= least)]
    rank = np.full(len(total), -1)
    rank[often] = np.arange(len(often))
    return rank[which], often, total[often]


def _frequent_words(rows: pa.Table, least: int, buckets: int) -> pa.Table:
    """The frequent words of a bucket with their ids, and for each block its numbers of these words."""
    lang, word = (rows.column(c).combine_chunks().dictionary_encode() for c in ("lang", "word"))
    codes = word.indices.to_numpy().astype(np.int64) * len(lang.dictionary) + lang.indices.to_numpy()
    _, example, which = np.unique(codes, return_index=True, return_inverse=True)
    rank, often, n = _numbered(which, rows.column("n").to_numpy(), least)
    block, code, bucket = rows.column("block").to_numpy(), rows.column("code").to_numpy(), rows.column("bucket")[0].as_py()
    kept = np.flatnonzero(rank >= 0)
    kept = kept[np.lexsort((code[kept], block[kept]))]
    blocks, starts = np.unique(block[kept], return_index=True)
    forms = rows.select(["lang", "word"]).take(pa.array(example[often]))
    return pa.concat_tables([
        _packed(blocks, [bucket] * len(blocks), starts, code[kept], np.zeros(len(kept), np.int64), rank[kept]),
        _rows(len(often), id=np.arange(len(often)) * buckets + bucket, n=n,
              lang=forms.column("lang").combine_chunks(), word=forms.column("word").combine_chunks())])


def _frequent_pairs(rows: pa.Table, least: int, buckets: int, last: bool) -> pa.Table:
    """The frequent pairs of a bucket with their ids, and for each block those that it holds."""
    first, second, n, row = _unpacked(rows)
    width, bucket = int(second.max()) + 1, rows.column("bucket")[0].as_py()
    codes, which = np.unique(first * width + second, return_inverse=True)
    rank, often, n = _numbered(which, n, least)
    firsts, seconds = codes[often] // width, codes[often] % width
    found = _rows(len(often), id=np.arange(len(often)) * buckets + bucket, n=n, first=firsts,
                  second=seconds * buckets + (bucket - firsts) % buckets)
    if last:
        return found
    kept = np.flatnonzero(rank >= 0)
    holders, starts = np.unique(row[kept], return_index=True)
    return pa.concat_tables([found, _packed(
        rows.column("block").to_numpy()[holders], [bucket] * len(holders), starts, first[kept], second[kept], rank[kept])])


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to four words (lang, phrase, size, n) found ``least`` times, and all words (lang, n)."""
    rows = stored(_blocks(docs), "phrases")
    words = rows.filter("word is not null")
    totals = stored(words.groupBy("lang").agg(F.sum("n").alias("n")), "phrases")
    buckets = (totals.agg(F.sum("n")).first()[0] or 0) // BUCKET + 1
    found = stored(words.select("block", "lang", "word", "code", "n", F.pmod(F.xxhash64("lang", "word"), F.lit(buckets)).alias("bucket"))
                   .groupBy("bucket").applyInArrow(lambda rows: _frequent_words(rows, least, buckets), _COUNTS), "phrases")
    blocks = rows.filter("words is not null").select(
        "block", "words", *[F.lit(None).cast("binary").alias(c) for c in ("word_ids", "labels", "label_ids")])
    single = found.filter("id is not null").select("id", "lang", F.col("word").alias("phrase"), "n")
    levels = [single]
    for size in range(2, LONGEST + 1):
        last = size == LONGEST
        known = found.filter("id is null").select(F.col("block").alias("of"), "bucket", "firsts", "seconds", "values")
        rows = stored(blocks.groupBy("block").cogroup(known.groupBy("of")).applyInArrow(
            lambda block, known: _longer(block, known, buckets, last), _COUNTS), "phrases")
        found = stored(rows.filter("words is null").select("block", "bucket", "firsts", "seconds", "values").groupBy("bucket").applyInArrow(
            lambda rows: _frequent_pairs(rows, least, buckets, last), _COUNTS), "phrases")
        blocks = rows.filter("words is not null").select("block", "words", "word_ids", "labels", "label_ids")
        start = levels[-1].select(F.col("id").alias("first"), "lang", F.col("phrase").alias("start"))
        end = single.select(F.col("id").alias("second"), F.col("phrase").alias("end"))
        levels.append(stored(found.filter("id is not null").select("id", "first", "second", "n").join(start, "first").join(end, "second").select(
            "id", "lang", F.concat_ws(" ", "start", "end").alias("phrase"), "n"), "phrases"))
    phrases = levels[0].withColumn("size", F.lit(1))
    for size, level in enumerate(levels[1:], 2):
        phrases = phrases.unionByName(level.withColumn("size", F.lit(size)))
    return phrases.drop("id"), totals


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, inside: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    ``docs`` needs the columns text and lang; a null language counts as ``und``.  Words are parted by spaces and
    tabs, and a phrase never crosses a mark of punctuation or a line end.  A phrase found ``a`` times, and at
    least ``least`` times, scores ``2 a / (l + r)`` in millionths, ``l`` and ``r`` being how often its two parts
    are found; of its cuts in two, the one of lowest score counts, the first of equal ones.  A phrase is left
    out if one longer phrase around it is there in ``inside`` percent of its places.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score; equal scores rank by ``a``, then
    by the phrase.  Empty and null texts and rows without frequent phrases add nothing but their words.
    """
    phrases, totals = frequent_phrases(docs, least)
    words = F.split("phrase", " ")

    def part(start, length):
        return F.concat_ws(" ", F.slice(words, start, length))

    long = phrases.filter("size > 1")
    cuts = long.select("lang", "phrase", F.col("n").alias("a"), F.posexplode(F.transform(
        F.sequence(F.lit(1), F.col("size") - 1),
        lambda k: F.struct(part(F.lit(1), k).alias("head"), part(k + 1, F.col("size") - k).alias("tail")))))
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    cuts = cuts.select("lang", "phrase", "a", F.col("pos").alias("k"), "col.*").join(heads, ["lang", "head"]).join(
        tails, ["lang", "tail"])
    score = F.expr(f"cast(a as decimal(20, 0)) * {2 * FULL_SCORE} div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    around = phrases.filter("size > 2").select("lang", F.col("n").alias("longer"), F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
            F.sequence(F.lit(1), F.col("size") - length + 1), lambda start: part(start, length))))).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = F.coalesce(F.col("longer").cast("decimal(20, 0)") * 100 < F.col("a").cast("decimal(20, 0)") * inside, F.lit(True))
    found = scored.join(around, ["lang", "phrase"], "left").filter(free).select("lang", "phrase", "a", "cut.*")

    # The best of each part of a language first, so that no task ranks all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
        found = found.filter(F.col("rank") <= top)
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


#: The same result, counted from every run of words.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(translate(coalesce(text, ''),
         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents),
worded AS (SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS w FROM pieces),
runs AS (
  SELECT lang, size, unnest(list_transform(range(1, len(w) - size + 2), lambda i: array_to_string(w[i:i + size - 1], ' '))) AS phrase
  FROM worded, (SELECT unnest([1, 2, 3, 4]) AS size)),
f AS (SELECT lang, size, phrase, count(*) AS n FROM runs GROUP BY ALL),
c AS (SELECT lang, size, phrase, n AS a, string_split(phrase, ' ') AS w FROM f WHERE size > 1 AND n >= 30),
cuts AS (
  SELECT lang, phrase, a, size, k, array_to_string(w[1:k], ' ') AS head, array_to_string(w[k + 1:], ' ') AS tail
  FROM (SELECT *, unnest(range(1, size)) AS k FROM c)),
scored AS (
  SELECT cuts.lang, cuts.phrase, a, k, h.n AS l, t.n AS r, (2000000::HUGEINT * a // (h.n + t.n))::BIGINT AS score
  FROM cuts JOIN f h ON h.lang = cuts.lang AND h.phrase = head JOIN f t ON t.lang = cuts.lang AND t.phrase = tail),
best AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
inner_phrases AS (
  SELECT lang, a, array_to_string(w[i:i + m - 1], ' ') AS phrase
  FROM (SELECT *, unnest(range(1, size - m + 2)) AS i FROM (SELECT *, unnest(range(2, size)) AS m FROM c))),
around AS (SELECT lang, phrase, max(a) AS longer FROM inner_phrases GROUP BY ALL),
ranked AS (
  SELECT best.lang, row_number() OVER (PARTITION BY best.lang ORDER BY score DESC, a DESC, best.phrase) AS rank,
         best.phrase, a, l, r, score
  FROM best LEFT JOIN around ON around.lang = best.lang AND around.phrase = best.phrase
  WHERE longer IS NULL OR 100 * longer < 80 * a)
SELECT ranked.lang, rank, phrase, a, l, r, n, score
FROM ranked JOIN (SELECT lang, sum(n)::BIGINT AS n FROM f WHERE size = 1 GROUP BY lang) USING (lang)
WHERE rank <= 2000
"""
