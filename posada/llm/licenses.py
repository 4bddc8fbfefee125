"""Licence notices and licence identifiers in texts."""

from __future__ import annotations

import functools
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from posada.llm.common import ascii_lower, ship

#: Notices that name a licence outright, as consecutive words, and the label of each.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices, reported in ``labels`` only.
MORE_NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "all rights reserved": "reserved",
}
#: How freely a text under each licence may be reused, from 0 to 1.
FREEDOM = {
    "cc0": 1.0, "mit": 1.0, "bsd": 1.0, "isc": 1.0, "zlib": 1.0, "unlicense": 1.0, "boost": 1.0, "ncsa": 1.0, "postgresql": 1.0,
    "upl": 1.0, "wtfpl": 1.0, "pddl": 1.0, "apache-2": 1.0, "apache-1": 0.9, "afl": 0.9, "python": 0.9, "cc-by": 0.9, "odc-by": 0.9,
    "artistic": 0.7, "lppl": 0.7, "ms-pl": 0.7, "mpl": 0.7, "ofl": 0.7, "cddl": 0.6, "epl": 0.6, "lgpl": 0.6, "cc-by-sa": 0.5,
    "eupl": 0.5, "odbl": 0.5, "cecill": 0.4, "gfdl": 0.4, "gpl": 0.4, "osl": 0.4, "agpl": 0.3, "cc-by-nc": 0.2, "cc-by-nc-sa": 0.2,
    "sspl": 0.2, "busl": 0.1, "cc-by-nd": 0.1, "cc-by-nc-nd": 0.1, "reserved": 0.0,
}
#: Identifiers whose label is not what is left of them without their version.
IDENTIFIERS = {
    "0bsd": "bsd", "bsd-1-clause": "bsd", "bsd-2-clause": "bsd", "bsd-2-clause-patent": "bsd", "bsd-3-clause": "bsd",
    "bsd-3-clause-clear": "bsd", "bsd-4-clause": "bsd", "apache-2": "apache-2", "apache-2.0": "apache-2", "apache-1.0": "apache-1",
    "apache-1.1": "apache-1", "bsl-1.0": "boost", "psf-2.0": "python",
}
#: What may follow a licence's name: its version, the country of that version, and whether later ones count.
_VERSION = re.compile(r"(-v?[0-9]+(\.[0-9]+)*(-[a-z]{2,3})?)?$")
_LATER = re.compile(r"(-only|-or-later|\+)$")
_BINDING = {"or": 1, "and": 2, "with": 3}
_TAG = "spdx license identifier"
_SEPARATORS = re.compile(r"[\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_EXPRESSION = re.compile(r"spdx-license-identifier:([^\r\n]*)")
_SYMBOL = re.compile(r"[()]|[a-z0-9.+-]+")

ship(__name__)


@functools.cache
def _automaton():
    """Finds every notice and the identifier tag in words parted and enclosed by single spaces."""
    found = ahocorasick.Automaton()
    for phrase in [*NOTICES, *MORE_NOTICES, _TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def label_of(identifier: str) -> str | None:
    """The label of a whole lower-case licence identifier, of whatever version; None if unknown."""
    name = _LATER.sub("", identifier)
    label = IDENTIFIERS.get(name) or _VERSION.sub("", name, count=1)
    return label if label in FREEDOM and label != "reserved" else None


def evaluate(expression: str) -> tuple[frozenset, float] | None:
    """The labels in a licence expression and how freely it lets a text be reused.

    ``or`` leaves the choice of the freer side, ``and`` binds to both, and ``with`` adds an
    exception to the licence before it, which changes neither.  They bind ever more closely in that
    order; parentheses override it.  Unknown licences have no label and freedom 0.  The
    expression ends where it stops being well formed; None if nothing of it is.
    """
    values, operators = [], []

    def reduce_above(binding: int) -> None:
        while operators and operators[-1] != "(" and _BINDING[operators[-1]] >= binding:
            operator, right, left = operators.pop(), values.pop(), values.pop()
            if operator == "with":
                values.append(left)
            else:
                values.append((left[0] | right[0], (max if operator == "or" else min)(left[1], right[1])))

    expects_value = True
    for symbol in _SYMBOL.findall(expression):
        if symbol == "(" and expects_value:
            operators.append(symbol)
        elif symbol == ")" and not expects_value and "(" in operators:
            reduce_above(0)
            operators.pop()
        elif symbol in _BINDING and not expects_value:
            reduce_above(_BINDING[symbol])
            operators.append(symbol)
            expects_value = True
        elif expects_value and symbol not in _BINDING and symbol not in "()":
            label = label_of(symbol)
            values.append((frozenset([label] if label else []), FREEDOM.get(label, 0.0)))
            expects_value = False
        else:
            break
    if expects_value and operators:
        while operators and operators[-1] == "(":
            operators.pop()
        if operators:
            operators.pop()
    operators = [o for o in operators if o != "("]
    reduce_above(0)
    return values[0] if values else None


def scan(text: str | None) -> dict:
    """Everything that a text says about its licence; null counts as the empty text.

    ``places`` are the first words of the notices of :data:`NOTICES`, counted from 0, with their
    labels.  ``score`` is the freedom that all notices and expressions leave together: the least
    of theirs, 0 for a text without any.
    """
    lowered = ascii_lower(text or "")
    words = _SEPARATORS.sub(" ", f" {lowered} ")
    hits = sorted((end - len(phrase) - 1, phrase) for end, phrase in _automaton().iter(words))
    places, labels, grants, expressions = [], set(), [], []
    word, seen = 0, 1
    for start, phrase in hits:
        word += words.count(" ", seen, start + 1)
        seen = max(seen, start + 1)
        if phrase in NOTICES:
            places.append((word, NOTICES[phrase]))
        if label := NOTICES.get(phrase) or MORE_NOTICES.get(phrase):
            labels.add(label)
            grants.append(FREEDOM[label])
    if any(phrase == _TAG for _, phrase in hits):
        expressions = [e.strip() for e in _EXPRESSION.findall(lowered)]
        for found in filter(None, map(evaluate, expressions)):
            labels |= found[0]
            grants.append(found[1])
    return {"n_words": words.count(" ") - 1, "places": places, "labels": sorted(labels),
            "score": min(grants, default=0.0), "expressions": expressions}


def scan_documents(docs: DataFrame) -> DataFrame:
    """One row per document with what :func:`scan` finds in its whole text.

    ``docs`` needs doc_id and text.  Returns (doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels, score, expressions).  Null, empty and repeated rows are scanned like
    any other; an empty table gives no rows.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_words", T.LongType()),
        T.StructField("n_base", T.LongType()), T.StructField("first_word", T.LongType()),
        T.StructField("last_word", T.LongType()), T.StructField("base_labels", T.StringType()),
        T.StructField("labels", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("expressions", T.ArrayType(T.StringType()))])

    def of_batches(batches):
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = scan(text.as_py())
                starts = [word for word, _ in found["places"]]
                rows.append((found["n_words"], len(starts), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted({label for _, label in found["places"]})), ",".join(found["labels"]),
                             found["score"], found["expressions"]))
            columns = zip(*rows) if rows else [[] for _ in schema.names[1:]]
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(of_batches, schema)
