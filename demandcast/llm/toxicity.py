"""Score texts for abuse with a learnt lexicon that also catches misspelled terms.

The lexicon holds words and word beginnings that mark abusive texts in a
labelled sample. Words of a text are matched by a Levenshtein automaton
intersected with the lexicon's trie, so a term is found despite one wrong,
missing, extra or swapped letter. What stands around a match then tells abuse
from quotation.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

FIT_ROWS = 20_000       # labelled rows that the lexicon is learnt from, at most
NEW_TEXTS = 3           # abusive texts that a term must explain beyond all others
MIN_TERM = 4            # letters of the shortest term
STEMS = range(4, 9)     # lengths of word beginnings that can become terms
MISSPELT_FROM = 5       # letters from which on a term may be misspelt
CONTEXT_CHARS = 60      # the window on either side of a match

_WORD = re.compile(r"[^\W_]+")
_REPORTING = re.compile(r"\b(?:said|says|quote[ds]?|wrote|called|the word|term|means|meaning|defined)\b", re.I)
_ADDRESS = re.compile(r"\b(?:you|your|you're|u|du|dich|ihr|tu|toi|vous|usted|eres)\b", re.I)
_QUOTES = {'"': '"', "“": "”", "«": "»", "„": "“", "‘": "’"}


class Matcher:
    """Finds the term that a word is, begins with, or misspells.

    ``terms`` are words; with a final ``*`` they stand for all longer words
    that begin so. The automaton's states are sets of (trie node, edits, letter
    still owed by a swap); their transitions are worked out when first needed
    and then looked up, so a word costs one lookup a letter.
    """

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.word_at: dict[int, str] = {}
        self.stem_at: dict[int, str] = {}
        self.depth_below = [0]  # letters of the longest term through a node
        for term in terms:
            node, letters = 0, term.rstrip("*")
            for c in letters:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.depth_below.append(0)
                node = self.children[node][c]
                self.depth_below[node] = max(self.depth_below[node], len(letters))
            (self.stem_at if term.endswith("*") else self.word_at)[node] = term
        self.alphabet = {c for node in self.children for c in node}
        self.states: dict[frozenset, int] = {}
        self.keys: list[frozenset] = []
        self.steps: list[dict[str, int | None]] = []
        self.results: list[tuple[str, int] | None] = []
        self.start = self._state({(0, 0, "")}, None)

    def _state(self, items: set[tuple[int, int, str]], stem: tuple[str, int] | None) -> int | None:
        """The number of a state; ``stem`` is the best beginning matched so far."""
        closed = set(items)
        for node, edits, owed in items:
            if edits == 0 and not owed:  # a letter of the term is missing from the word
                closed |= {(n, 1, "") for n in self.children[node].values() if self.depth_below[n] >= MISSPELT_FROM}
        if not closed and stem is None:
            return None
        key = frozenset([*closed, stem])
        if key not in self.states:
            self.states[key] = len(self.steps)
            self.keys.append(key)
            self.steps.append({})
            self.results.append(self._nearest(closed, self.word_at, stem))
        return self.states[key]

    @staticmethod
    def _nearest(items: set, terms: dict[int, str], other: tuple[str, int] | None) -> tuple[str, int] | None:
        """Of the terms that end at one of ``items``, and ``other``, the one with fewest edits."""
        ends = [(terms[node], edits) for node, edits, owed in items if not owed and node in terms
                and (edits == 0 or len(terms[node].rstrip("*")) >= MISSPELT_FROM)]
        return min([*ends, *([other] if other else [])], key=lambda m: (m[1], m[0]), default=None)

    def _step(self, state: int, letter: str) -> int | None:
        key = self.keys[state]
        stem = next((i for i in key if i is None or len(i) == 2), None)
        items = {i for i in key if i is not None and len(i) == 3}
        stem = self._nearest(items, self.stem_at, stem)
        after = set()
        for node, edits, owed in items:
            below = self.children[node]
            if owed:
                if letter == owed:
                    after.add((node, edits, ""))
                continue
            if letter in below:
                after.add((below[letter], edits, ""))
            if edits == 0:
                if node == 0 or self.depth_below[node] >= MISSPELT_FROM:
                    after.add((node, 1, ""))  # an extra letter
                for c, n in below.items():
                    if c != letter and self.depth_below[n] >= MISSPELT_FROM:
                        after.add((n, 1, ""))  # a wrong letter
                        if letter in self.children[n]:
                            after.add((self.children[n][letter], 1, c))  # two letters swapped
        return self._state(after, stem)

    def match(self, word: str) -> tuple[str, int] | None:
        """(term, edits) for the nearest term, or None. ``word`` is in lower case."""
        state = self.start
        for c in word:
            if c not in self.alphabet:
                c = ""
            steps = self.steps[state]
            if c not in steps:
                steps[c] = self._step(state, c)
            state = steps[c]
            if state is None:
                return None
        return self.results[state]


def context_weight(text: str, start: int, end: int) -> float:
    """How much a match counts: less in quotation marks or after a reporting word, more if it addresses someone."""
    left, right = text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS]
    quoted = any(left.rfind(a) > (left.rfind(b) if a != b else -1) and b in right
                 and (a != b or left.count(a) % 2 == 1) for a, b in _QUOTES.items())
    if quoted or _REPORTING.search(left[-25:]):
        return 0.3
    return 1.5 if _ADDRESS.search(left[-25:] + " " + right[:25]) else 1.0


def lower_case(text: str) -> str:
    """The text in lower case, every character in its place; those that would become two stay."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c if len(x := c.lower()) > 1 else x for c in text)


class Lexicon:
    """Terms with the log-odds that each adds, found as it stands or misspelt."""

    def __init__(self, weights: dict[tuple[str, int], float], prior: float):
        self.weights, self.prior = weights, prior
        self.matcher = Matcher(sorted({term for term, _ in weights}))

    def __reduce__(self):
        return Lexicon, (self.weights, self.prior)

    def matches(self, text: str) -> list[tuple[str, int, int, int]]:
        """(term, edits, start, end) of every match in the text."""
        lower = lower_case(text)
        match = self.matcher.match
        hits = {w: m for w in set(_WORD.findall(lower)) if (m := match(w))}
        if not hits:
            return []
        return [(*hits[m[0]], m.start(), m.end()) for m in _WORD.finditer(lower) if m[0] in hits]

    def score(self, text: str) -> float:
        """From 0 to 1: how likely the text is abusive. Every term counts once, where its context is worst."""
        strongest: dict[str, float] = {}
        for term, edits, start, end in self.matches(text):
            weight = self.weights[term, edits] * context_weight(text, start, end)
            strongest[term] = max(strongest.get(term, 0.0), weight)
        return 1 / (1 + math.exp(-min(30.0, self.prior + sum(strongest.values()))))


def candidate_terms(text: str) -> set[str]:
    """All words of the text and the beginnings of longer words, as possible terms."""
    words = {w for w in _WORD.findall(text.lower()) if len(w) >= MIN_TERM}
    return words | {f"{w[:n]}*" for w in words for n in STEMS if n < len(w)}


def _counted(sample: DataFrame, terms_of) -> DataFrame:
    """``term, edits, toxic, clean``: how many distinct texts of either label have a term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):  # bounds the number of terms held at once
                part = batch.slice(lo, 500).to_pydict()
                seen = [Counter(), Counter()]
                for text, toxic in zip(part["text"], part["toxic"]):
                    seen[toxic].update(terms_of(text))
                keys = sorted(seen[0].keys() | seen[1].keys())
                yield pa.RecordBatch.from_pydict({
                    "term": pa.array([k[0] for k in keys], pa.string()), "edits": pa.array([k[1] for k in keys], pa.int64()),
                    "toxic": pa.array([seen[1][k] for k in keys], pa.int64()),
                    "clean": pa.array([seen[0][k] for k in keys], pa.int64())})

    return (sample.mapInArrow(count, "term string, edits long, toxic long, clean long")
            .groupBy("term", "edits").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def surprise(toxic: Column, clean: Column, share: float) -> Column:
    """How unlikely such counts are if the term had no bearing on abuse, of which there is ``share``; in nats."""
    def part(n: Column, expected: float) -> Column:
        return F.when(n > 0, n * F.log(n / (toxic + clean) / expected)).otherwise(0.0)

    return part(toxic, share) + part(clean, 1 - share)


def _terms_of_each(texts: DataFrame, candidates: dict[str, int]) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [sorted(candidate_terms(t.as_py()) & candidates.keys()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(lists, pa.list_(pa.string()))], names=["terms"])

    return texts.mapInArrow(find, "terms array<string>")


def _covering(explains: dict[str, set[int]], order: dict[str, int], least: int, many: float) -> list[str]:
    """Terms that explain ``many`` of the texts, or at least ``least`` that no other term explains.

    Words that merely stand in copies of one abusive text add nothing to the
    terms that made it abusive, and so stay out. Of terms that begin alike
    the one that explains most speaks for all.
    """
    terms: list[str] = []
    for t in order:
        if len(explains[t]) >= many and not any(t[:MIN_TERM] == s[:MIN_TERM] for s in terms):
            terms.append(t)
    known = set().union(*(explains[t] for t in terms))
    explains = {t: rest for t, texts in explains.items() if len(rest := texts - known) >= least}
    while explains:
        best = min(explains, key=lambda t: (-len(explains[t]), order[t]))
        new = explains.pop(best)
        if len(new) < least:
            break
        terms.append(best)
        explains = {t: rest for t, texts in explains.items() if len(rest := texts - new) >= least}
    return terms


def learn_lexicon(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS,
                  id_col: str = "doc_id", text_col: str = "text") -> Lexicon:
    """Learn terms and weights from documents whose ``labels`` (``doc_id, toxic``: 0 or 1) are given.

    At most about ``fit_rows`` labelled documents are read, chosen by a hash
    of their id; null labels are ignored and equal texts count once. Without
    any labelled abuse the lexicon is empty and every score is low.
    """
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int"))
    share = min(1.0, fit_rows / max(1, labels.count()))
    chosen = labels.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 11) < math.ceil(share * (1 << 53)))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # The chosen labels are bounded by fit_rows.
    sample = texts.join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic")).persist()
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)

    def evidence(t: float, c: float) -> float:
        return math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))

    # A term is admitted if, among as many terms as there are, none would stand in abusive texts so often by chance.
    counted = _counted(sample, lambda text: [(t, 0) for t in candidate_terms(text)]).persist()
    abuse = (toxic + 0.5) / (toxic + clean + 1)
    luck = math.log(max(1, counted.count()))
    found = (counted.where(F.col("toxic") >= NEW_TEXTS)
             .where(surprise(F.col("toxic"), F.col("clean"), abuse) >= luck)
             .where(F.col("clean") <= 0.08 * F.col("toxic") * (clean + 1) / (toxic + 1))
             .orderBy(F.desc(F.col("toxic") - F.col("clean")), F.desc(F.length("term")), "term").collect())
    counted.unpersist()
    candidates = {r["term"]: i for i, r in enumerate(found)}
    # Which abusive texts of the sample each candidate explains.
    explains: dict[str, set[int]] = {t: set() for t in candidates}
    for i, r in enumerate(_terms_of_each(sample.where("toxic = 1"), candidates).toLocalIterator()):
        for t in r["terms"]:
            explains[t].add(i)
    terms = _covering(explains, candidates, NEW_TEXTS, max(4, 0.1 * toxic))
    matcher = Lexicon({(t, e): 1.0 for t in terms for e in (0, 1)}, 0.0)
    counts = {(r["term"], r["edits"]): (r["toxic"], r["clean"]) for r in _counted(
        sample, lambda text: {(t, e) for t, e, _, _ in matcher.matches(text)}).collect()}
    sample.unpersist()
    weights = {}
    for term in terms:
        weights[term, 0] = max(0.0, evidence(*counts.get((term, 0), (0, 0))))
        t, c = counts.get((term, 1), (0, 0))
        # A misspelling not seen in clean texts is trusted nearly as much as the term itself.
        weights[term, 1] = min(0.8 * weights[term, 0], max(0.0, evidence(t, c)) if t + c else math.inf)
    return Lexicon(weights, math.log((toxic + 0.5) / (clean + 1)) if toxic else -4.0)


def score_texts(docs: DataFrame, lexicon: Lexicon, text_col: str = "text",
                score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``: how likely each whole text is abusive. A null text counts as empty."""
    docs = docs.drop(score_col)
    at = docs.columns.index(text_col)
    model = docs.sparkSession.sparkContext.broadcast(lexicon)  # learnt from FIT_ROWS texts at most
    schema = StructType([*docs.schema.fields, StructField(score_col, DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.value.score(t.as_py() or "") for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=schema.names)

    return docs.mapInArrow(score, schema)
