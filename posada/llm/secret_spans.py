"""Secrets in texts: known patterns, and others tagged by a conditional random field."""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from posada.llm.common import bounded_sample, ship

#: Known patterns with the group that holds the secret and its least length, in reporting order.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
_HEX = re.compile(r"[0-9a-f]{16,}")
#: The kind of spans that only the random field finds.
TAGGED = "tagged"
#: Documents that the random field is fitted on, at most; of each, the surroundings of so many known
#: secrets and of one other place, all drawn by hash over the whole text.
MAX_DOCUMENTS, MAX_SECRETS = 3000, 3
#: Characters on either side of such a place.
AROUND = 40
#: Words that a task remembers the scores of.
REMEMBERED = 200_000
BEGIN, INSIDE, OUTSIDE = range(3)
FEATURES = 1 << 15
ROUNDS, BATCH, RATE, DECAY = 12, 512, 0.5, 1e-4
_BREAKS = r"""\s"'`,;:=(){}\[\]<>|"""
#: What stands before a token, and the token; the last one may be empty.
_TOKEN = re.compile(rf"([{_BREAKS}.?]*)([^{_BREAKS}.?](?:[^{_BREAKS}]*[^{_BREAKS}.?])?|\Z)")
_NAMED = re.compile(r"pass|pwd|secret|token|key|credential|auth|bearer", re.IGNORECASE | re.ASCII)
_SHAPE = re.compile(r"(?:(?P<digits>[0-9.-]+)|(?P<hex>[0-9a-f]+)|(?P<HEX>[0-9A-F]+)|(?P<small>[0-9a-z]+)|(?P<CAPITALS>[0-9A-Z]+)|(?P<plain>[0-9A-Za-z]+))\Z")
#: From this length on a token counts as very long.
_LONG = 30
#: What the field is taught besides the known secrets: the names and signs that secrets are given with.
NAMES = ("password", "passwd", "pwd", "secret", "token", "api_key", "client_secret", "auth_token", "access key", "credential",
         "DB_PASSWORD", "private-key", "passphrase", "bearer")
SIGNS = ("=", ": ", " = ", ":", '="', '": "', " := ")

ship(__name__)


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every match of the known patterns, by start and then in their order."""
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        if kind == "assign" and not _is_assigned(text):
            continue
        # a run of hexadecimal digits matches as a whole, so short runs need not be visited
        for match in (_HEX if kind == "hex" else pattern).finditer(text):
            if len(match[group]) >= least:
                found.append((*match.span(), kind))
    order = list(PATTERNS)
    return sorted(found, key=lambda span: (span[0], order.index(span[2])))


def _hashed(*names: str) -> list[int]:
    return [zlib.crc32(name.encode("utf-8", "surrogatepass")) % FEATURES for name in names]


def _form(word: str) -> tuple[str, int, int]:
    """The kind of characters in a word, its length and how varied it is, both in steps."""
    shape = "letters" if word.isalpha() else (match := _SHAPE.match(word)) and match.lastgroup or "any"
    size = len(word)
    return shape, min(size, 64) // 4, len(set(word)) * 8 // max(1, size)


@cache
def _of_form(shape: str, length: int, variety: int) -> list[int]:
    return _hashed(f"shape {shape}", f"length {length}", f"{shape} {length}", f"variety {variety}", "any")


def _as_neighbours(words: list[str]) -> np.ndarray:
    """For each word the features that it gives to the token after it and to the one before it."""
    written = "\n".join(words).lower().encode("utf-8", "surrogatepass").split(b"\n")
    hashed = np.fromiter(map(zlib.crc32, written), np.int64, len(words))
    return np.stack([hashed % FEATURES, hashed // FEATURES % FEATURES], 1)


def _of_gap(gap: str) -> tuple[int, int]:
    """The features that a gap gives to the token after it and to the one before it."""
    return tuple(_hashed(f"gap {gap[-1:]}", f"then {gap[:1]}"))


def _is_assigned(gap: str) -> bool:
    return "=" in gap or ":" in gap


#: A feature for each answer to: named like a secret, assigned, made of letters only.
_JOINT = np.array(_hashed(*(f"joint {i}" for i in range(8))))


def _of_file(text: str, long_tokens: int, tokens: int) -> list[int]:
    """Features of a whole text: how common assignments, the symbols of code and very long tokens are."""
    shares = {"assignments": (text.count("=") + text.count(":")) * 20 / max(1, len(text)),
              "code": sum(map(text.count, "{}<>$;")) * 20 / max(1, len(text)), "long": long_tokens / max(1, tokens)}
    return _hashed(*(f"file {name} {(share > 0) + (share > 0.02) + (share > 0.2)}" for name, share in shares.items()))


def _split(text: str) -> tuple[list[str], list[str]]:
    """The tokens of a text, and the gaps before each and after the last."""
    gaps, tokens = map(list, zip(*_TOKEN.findall(text)))
    if tokens[-1]:
        return tokens, [*gaps, ""]
    return tokens[:-1], gaps


def file_features(text: str) -> list[int]:
    """What a whole text tells about each of its tokens."""
    tokens, _ = _split(text)
    return _of_file(text, sum(len(token) >= _LONG for token in tokens), len(tokens))


def token_runs(text: str, about: list[int] | None = None) -> list[list[tuple[int, int, list[int]]]]:
    """All tokens of a text as one run of (start, end, features); no run without tokens.

    Features tell the form of the token, the words before and after it, what stands between, and
    what the file is like; ``about`` gives the latter where ``text`` is only a part of the file.
    """
    tokens, gaps = _split(text)
    about = file_features(text) if about is None else about
    beside = _as_neighbours(["", *tokens, ""]).tolist()
    run, at = [], 0
    for i, token in enumerate(tokens):
        joint = 4 * bool(i and _NAMED.search(tokens[i - 1])) + 2 * _is_assigned(gaps[i]) + token.isalpha()
        start = at + len(gaps[i])
        at = start + len(token)
        run.append((start, at, [*_of_form(*_form(token)), beside[i][0], beside[i + 2][1],
                                _of_gap(gaps[i])[0], _of_gap(gaps[i + 1])[1], int(_JOINT[joint]), *about]))
    return [run] if run else []


def _name(draw: random.Random, words: list[str]) -> str:
    """A name for a secret, in two of three cases part of a longer one that is rarely seen twice."""
    name, word = draw.choice(NAMES), draw.choice(words)
    return draw.choice((name, f"{word}_{name}", f"{name}{draw.choice('_-.')}{word}"))


def _made_up_secret(draw: random.Random, words: list[str]) -> str:
    some = "".join(draw.choices(words, k=2)).lower()[:12]
    mixed = string.ascii_letters + string.digits
    return draw.choice((
        some + "".join(draw.choices(string.ascii_lowercase, k=4)),
        some[:8] + str(draw.randrange(1, 9999)),
        "".join(draw.choices(mixed + "!@#$%^&*+/_-", k=draw.randrange(6, 24))) + draw.choice(mixed),
        "".join(draw.choices(mixed, k=draw.randrange(8, 40)))))


def _harmless(draw: random.Random, words: list[str]) -> str:
    """Something that looks a little like a secret, or like its surroundings, and is none."""
    word, other = draw.choices(words, k=2)
    number = str(draw.randrange(10 ** draw.randrange(1, 9)))
    return draw.choice((
        f"{word}{draw.choice(SIGNS)}{draw.choice((other, number, f'{other}{number[:2]}'))}",
        f"{_name(draw, words)} {other}", f"{word}.{number[:2]}@{other}.com", f"https://{word}.org/{other}/{number}",
        f"{word} {number[:4]}-{number[-2:]}-{number[:2]}", f"{word}{number}", f"{word}-{other}_{number[:3]}"))


def examples(text: str) -> list[tuple[list[list[int]], list[int]]]:
    """(features, tags) of the surroundings of known secrets and of one other place in a text.

    The known patterns find few kinds of secrets.  So the other place also teaches with a made-up
    secret written into it, of other names, signs and values, and with made-up harmless words.
    """
    values = [(*match.span(group), kind) for kind, (pattern, group, least) in PATTERNS.items()
              for match in (_HEX if kind == "hex" else pattern).finditer(text) if len(match[group]) >= least]
    drawn = sorted(values, key=lambda value: zlib.crc32(f"{value}".encode()))[:MAX_SECRETS]
    draw = random.Random(zlib.crc32(text.encode("utf-8", "surrogatepass")))
    other = text.find(" ", draw.randrange(len(text) + 1)) + 1
    found = []
    for start, end, _ in [*drawn, (other, other, None)]:
        first = max(0, start - AROUND)
        found.append((text[first:end + AROUND], [(a - first, b - first) for a, b, _ in values]))
    before, after = text[max(0, other - AROUND):other], text[other:other + AROUND]
    if not any(a < other + AROUND and other - AROUND < b for a, b, _ in values):
        words = [word for word in _split(before + after)[0] if word.isalpha()] or ["word"]
        for _ in range(2):
            named, secret = before + _name(draw, words) + draw.choice(SIGNS), _made_up_secret(draw, words)
            found.append((f"{named}{secret} {after}", [(len(named), len(named) + len(secret))]))
            found.append((f"{before}{_harmless(draw, words)} {after}", []))
    about = file_features(text)
    return [([features for *_, features in run], tags_of(run, spans)) for part, spans in found for run in token_runs(part, about)]


def tags_of(run, spans) -> list[int]:
    """Tags that the spans give to a run: the first token of a secret begins it.

    Spans of the kind "assign" start with the name that the secret is assigned to, which is outside.
    """
    tags, current, begun = [], None, False
    for start, end, _ in run:
        span = next((s for s in spans if s[0] < end and start < s[1]), None)
        if span is None or span != current and span[2:] == ("assign",):
            tags.append(OUTSIDE)
            begun = False
        else:
            tags.append(INSIDE if span == current and begun else BEGIN)
            begun = True
        current = span
    return tags


def _slopes(emit: np.ndarray, move: np.ndarray, features: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How the mean log-likelihood of runs of one length changes with the scores of tags and moves."""
    local = emit[features].sum(2)
    count, size = local.shape[:2]
    ahead, back = [local[:, 0]], [np.zeros_like(local[:, 0])]
    for i in range(1, size):
        ahead.append(local[:, i] + np.logaddexp.reduce(ahead[-1][:, :, None] + move, axis=1))
        back.append(np.logaddexp.reduce(move + (local[:, size - i] + back[-1])[:, None, :], axis=2))
    back.reverse()
    whole = np.logaddexp.reduce(ahead[-1], axis=1)
    error = (truth - np.exp(np.stack(ahead, 1) + np.stack(back, 1) - whole[:, None, None])) / count
    moved = np.zeros((3, 3))
    for i in range(1, size):
        both = ahead[i - 1][:, :, None] + move + (local[:, i] + back[i])[:, None, :] - whole[:, None, None]
        moved += (truth[:, i - 1, :, None] * truth[:, i, None, :] - np.exp(both)).sum(0) / count
    return error, moved


def fit(runs: list[tuple[list[list[int]], list[int]]]) -> dict:
    """Weights of a linear-chain conditional random field for (features, tags) of runs.

    Climbs the likelihood with forward and backward sums over up to :data:`BATCH` runs of one length at a time.
    """
    emit, move = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    by_length = defaultdict(list)
    for features, tags in runs:
        by_length[len(tags)].append((features, tags))
    order = np.random.default_rng(0)
    batches = []
    for group in by_length.values():
        features, truth = np.array([f for f, _ in group]), np.eye(3)[np.array([t for _, t in group])]
        mixed = order.permutation(len(group))
        batches += [(features[part], truth[part]) for part in np.split(mixed, range(BATCH, len(group), BATCH))]
    emit_sum, move_sum = np.full_like(emit, 1e-4), np.full_like(move, 1e-4)
    for _ in range(ROUNDS):
        for at in order.permutation(len(batches)):
            features, truth = batches[at]
            weight = len(truth) / BATCH
            error, moved = _slopes(emit, move, features, truth)
            used, places = np.unique(features, return_inverse=True)
            places = places.ravel()
            up = np.stack([np.bincount(places, np.repeat(error[:, :, tag].ravel(), features.shape[2]), len(used))
                           for tag in range(3)], 1) * weight - DECAY * emit[used]
            moved = moved * weight - DECAY * move
            emit_sum[used] += up ** 2
            move_sum += moved ** 2
            emit[used] += RATE * up / np.sqrt(emit_sum[used])
            move += RATE * moved / np.sqrt(move_sum)
    if not batches:
        emit[:, OUTSIDE] = 1.0
    return {"emit": emit, "move": move.tolist()}


def _best_path(scores: list[list[float]], move: list[list[float]]) -> list[int]:
    best, steps = scores[0], []
    for local in scores[1:]:
        come = [max(range(3), key=lambda before: best[before] + move[before][tag]) for tag in range(3)]
        steps.append(come)
        best = [best[come[tag]] + move[come[tag]][tag] + local[tag] for tag in range(3)]
    tags = [max(range(3), key=best.__getitem__)]
    for come in reversed(steps):
        tags.append(come[tags[-1]])
    return tags[::-1]


def best_tags(run, model: dict) -> list[int]:
    """The most likely tags of a run, by Viterbi."""
    return _best_path([[sum(model["emit"][f][tag] for f in features) for tag in range(3)] for *_, features in run], model["move"])


class _Table(dict):
    """Numbers texts as they are first met, and keeps the scores and facts of each."""

    def __init__(self, work_out, scores: int, facts: int):
        self.work_out, self.new = work_out, []
        self.scores, self.facts = np.zeros((1024, scores, 3)), np.zeros((1024, facts), np.int64)

    def __missing__(self, text: str) -> int:
        self[text] = number = len(self)
        self.new.append(text)
        return number

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores and facts of ``texts``; those of new ones are worked out in one step."""
        if len(self) > REMEMBERED:
            self.clear()
        at = np.fromiter(map(self.__getitem__, texts), np.int64, len(texts))
        if self.new:
            first = len(self) - len(self.new)
            if more := max(0, len(self) - len(self.scores)):
                more = max(more, len(self.scores))
                self.scores = np.concatenate([self.scores, np.zeros((more, *self.scores.shape[1:]))])
                self.facts = np.concatenate([self.facts, np.zeros((more, self.facts.shape[1]), np.int64)])
            self.scores[first:len(self)], self.facts[first:len(self)] = self.work_out(self.new)
            self.new = []
        return self.scores[at], self.facts[at]


class Tagger:
    """Finds the spans that a fitted random field tags in whole texts.

    What a word or a gap adds to the scores of its token and of the neighbours is worked out once.
    """

    def __init__(self, model: dict):
        self.emit, self.move = np.asarray(model["emit"]), model["move"]
        self.sure = 2 * float(np.ptp(self.move))
        self.words, self.gaps = _Table(self._of_words, 3, 3), _Table(self._of_gaps, 2, 2)
        self.forms, self.form_scores, self.form_letters = {}, [], []

    def _of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        forms = []
        for form in map(_form, words):
            if form not in self.forms:
                self.forms[form] = len(self.forms)
                self.form_scores.append(self.emit[_of_form(*form)].sum(0))
                self.form_letters.append(form[0] == "letters")
            forms.append(self.forms[form])
        scores, facts = np.empty((len(words), 3, 3)), np.zeros((len(words), 3), np.int64)
        scores[:, 0], scores[:, 1:] = np.array(self.form_scores)[forms], self.emit[_as_neighbours(words)]
        facts[:, 0], facts[:, 2] = np.fromiter(map(len, words), np.int64, len(words)), np.array(self.form_letters)[forms]
        if _NAMED.search("\n".join(words)):
            facts[:, 1] = [_NAMED.search(word) is not None for word in words]
        return scores, facts

    def _of_gaps(self, gaps: list[str]) -> tuple[np.ndarray, list]:
        return self.emit[np.array([_of_gap(gap) for gap in gaps])], [(len(gap), _is_assigned(gap)) for gap in gaps]

    def spans(self, text: str) -> list[list[int]]:
        """[start, end] of each span.

        A token is surely outside where that scores higher by more than two moves can make up for,
        so the best path is only searched between such tokens.
        """
        tokens, gaps = _split(text)
        if not tokens:
            return []
        by_word, (sizes, named, letters) = (part.swapaxes(0, 1) for part in self.words.of(["", *tokens, ""]))
        by_gap, (between, assigned) = (part.swapaxes(0, 1) for part in self.gaps.of(gaps))
        sizes = sizes[1:-1]
        local = by_word[0, 1:-1] + by_word[1, :-2] + by_word[2, 2:] + by_gap[0, :-1] + by_gap[1, 1:]
        local += self.emit[_JOINT[4 * named[:-2] + 2 * assigned[:-1] + letters[1:-1]]]
        local += self.emit[_of_file(text, int((sizes >= _LONG).sum()), len(tokens))].sum(0)
        unsure = np.flatnonzero(local[:, OUTSIDE] - local[:, :OUTSIDE].max(1) <= self.sure)
        if not len(unsure):
            return []
        ends = np.cumsum(sizes + between[:-1])
        found = []
        for part in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1):
            first, current = max(0, int(part[0]) - 1), None
            tags = _best_path(local[first:int(part[-1]) + 2].tolist(), self.move)
            for at, tag in enumerate(tags, first):
                if tag == OUTSIDE:
                    current = None
                elif tag == INSIDE and current is not None:
                    current[1] = int(ends[at])
                else:
                    current = [int(ends[at] - sizes[at]), int(ends[at])]
                    found.append(current)
        return found


def all_spans(text: str, model: dict | Tagger) -> list[tuple[int, int, str]]:
    """Known spans and, where they overlap none of these, spans that the random field tags."""
    known = known_spans(text)
    covered = (model if isinstance(model, Tagger) else Tagger(model)).spans(text)
    furthest, at = -1, 0
    added = []
    for start, end in covered:
        while at < len(known) and known[at][0] < end:
            furthest = max(furthest, known[at][1])
            at += 1
        if furthest <= start:
            added.append((start, end, TAGGED))
    order = [*PATTERNS, TAGGED]
    return sorted(known + added, key=lambda span: (span[0], order.index(span[2])))


def _written(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def train(docs: DataFrame) -> dict:
    """Fits the random field to the known spans in up to :data:`MAX_DOCUMENTS` documents."""
    def of_batches(batches):
        for batch in batches:
            found = []
            for text in batch.column("text"):
                found += examples(text.as_py() or "")
            yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in found], pa.list_(pa.list_(pa.int32()))),
                                              pa.array([t for _, t in found], pa.list_(pa.int32()))], ["features", "tags"])

    ids = bounded_sample(docs.select("doc_id").filter("doc_id IS NOT NULL").distinct(), "doc_id", MAX_DOCUMENTS)
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").select("text")
    rows = texts.mapInArrow(of_batches, "features array<array<int>>, tags array<int>").collect()
    return fit([(r.features, r.tags) for r in sorted(rows)])


def scan_documents(docs: DataFrame, model: dict) -> DataFrame:
    """One row (doc_id, n_assign, n_access, n_hex, base_sha256, spans) per document.

    The counts and the hash are of the known spans in the whole text, written kind:start:end and
    joined by commas; ``spans`` lists all spans.  Null counts as empty and has none; repeated rows
    are scanned alike; an empty table gives no rows.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           *(T.StructField(f"n_{kind}", T.LongType()) for kind in PATTERNS),
                           T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())])

    def of_batches(batches):
        tagger = Tagger(model)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                spans = all_spans(text.as_py() or "", tagger)
                known = [span for span in spans if span[2] != TAGGED]
                rows.append((*(sum(span[2] == kind for span in known) for kind in PATTERNS),
                             hashlib.sha256(_written(known).encode()).hexdigest(), _written(spans)))
            columns = zip(*rows) if rows else [[] for _ in schema.names[1:]]
            kinds = [pa.int64()] * len(PATTERNS) + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(of_batches, schema)
