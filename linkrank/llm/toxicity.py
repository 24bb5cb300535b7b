"""Toxicity scores from a weighted finite-state grammar of clauses.

Words of a lexicon are read as insults, threats, targets, negations or verbs
of speech. Three small transducers (denial, reported speech, aim) are composed
into one machine that reads the clauses holding an insult or a threat and
weighs each match: "you idiot" counts more than "idiot", "not an idiot" and
"he said idiot" count less. A logistic curve over the weights of a text's
clauses gives its score.

English words are built in. Words or word beginnings that mark toxic texts in
any language are added from labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.shingles import text_chunks, use_small_batches
from linkrank.llm.training import fit_logistic, fold, labelled_sample
from linkrank.sources.tables import read_table

# Built-in English lexicon (negations and verbs of speech also in German,
# French and Spanish), by the part a word plays in a clause.
WORDS = {
    "insult": "idiot idiots moron morons stupid loser losers scum trash worthless pathetic disgusting clown dumb imbecile filth vermin bastard",
    "threat": "kill murder hurt destroy stab shoot strangle",
    "target": "you your yours he she him her they them",
    "negation": "not never no isn aren wasn nicht kein keine pas jamais nunca",
    "speech": "said says called wrote claimed quoted sagte dit dijo",
}
SPEAKING_PARTS = tuple(WORDS)
LONGEST = 12


class Transducer:
    """A weighted finite-state transducer. `arcs[state, symbol]` is (next
    state, output or None, weight); a symbol without an arc passes unchanged."""

    def __init__(self, arcs: dict[tuple, tuple]):
        self.arcs = arcs

    def step(self, state, symbol):
        return self.arcs.get((state, symbol), (state, symbol, 1.0))

    def then(self, other: Transducer, symbols: Iterable[str]) -> Transducer:
        """The composition: `other` reads what this one writes."""
        arcs, seen, todo = {}, {(0, 0)}, [(0, 0)]
        while todo:
            a, b = state = todo.pop()
            for symbol in symbols:
                a2, out, weight = self.step(a, symbol)
                b2, out, weight2 = other.step(b, out) if out else (b, None, 1.0)
                arcs[state, symbol] = ((a2, b2), out, weight * weight2)
                if (a2, b2) not in seen:
                    seen.add((a2, b2))
                    todo.append((a2, b2))
        # States are numbered anew so that 0 is the start of the result too.
        number = {s: i for i, s in enumerate(sorted(seen, key=lambda s: s != (0, 0)))}
        return Transducer({(number[s], x): (number[t], out, w) for (s, x), (t, out, w) in arcs.items()})


def clause_grammar() -> Transducer:
    """Denial, then reported speech, then aim, as one machine."""
    denial = Transducer(
        {(0, "negation"): (1, None, 1.0), (1, "negation"): (0, None, 1.0), (1, "insult"): (0, "insult", 0.3), (1, "threat"): (0, "threat", 0.3)}
    )
    speech = Transducer({(0, "speech"): (1, None, 1.0), (1, "speech"): (1, None, 1.0), (1, "insult"): (1, "insult", 0.5), (1, "threat"): (1, "threat", 0.5)})
    aim = Transducer(
        {(0, "target"): (1, None, 1.0), (1, "target"): (1, None, 1.0), (1, "insult"): (1, "insult", 1.5), (0, "threat"): (0, "threat", 0.5), (1, "threat"): (1, "threat", 1.5)}
    )
    return denial.then(speech, SPEAKING_PARTS).then(aim, SPEAKING_PARTS)


_POWERS = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(1, LONGEST * 4 + 1)], dtype=np.uint64)


def _letters() -> np.ndarray:
    """Letters by byte: A-Z as a-z, all bytes of other scripts, else 0."""
    table = np.zeros(256, dtype=np.uint64)
    table[97:123] = np.arange(97, 123)
    table[65:91] = table[97:123]
    table[128:] = np.arange(128, 256)
    return table


_LETTERS = _letters()
_CLAUSE_END = np.isin(np.arange(256), list(b".,;:!?\n|"))


def _hash(word: str) -> int:
    return sum(int(_LETTERS[b]) * int(p) for b, p in zip(word.encode(), _POWERS, strict=False)) % (1 << 64)


@dataclass
class ToxicityModel:
    """`entries`: word or word beginning (with a trailing *) to (part, weight).
    `weights`: of the two text features and the intercept."""

    entries: dict[str, tuple[str, float]]
    weights: tuple[float, float, float] = (3.0, 0.5, -2.0)
    _tables: dict = field(default_factory=dict, repr=False)

    def tables(self) -> dict[int, tuple]:
        """By length in bytes: sorted hashes, parts, weights, whether the whole
        word must match, and a table of the hashes' top bits."""
        if not self._tables:
            by: dict[int, list] = {}
            for word, (part, weight) in self.entries.items():
                stem = word.rstrip("*")
                by.setdefault(len(stem.encode()), []).append((_hash(stem), SPEAKING_PARTS.index(part), weight, not word.endswith("*")))
            for n, rows in by.items():
                rows.sort()
                hashes = np.array([r[0] for r in rows], dtype=np.uint64)
                top = np.zeros(1 << 16, dtype=bool)
                top[hashes >> np.uint64(48)] = True
                self._tables[n] = (hashes, np.array([r[1] for r in rows]), np.array([r[2] for r in rows]), np.array([r[3] for r in rows]), top)
        return self._tables


def _lowered(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with the capitals of Latin-1 (À to Þ) as small letters."""
    capital = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    if len(capital):
        data = data.copy()
        data[capital] += 0x20
    return data


def clause_features(column: pa.Array, model: ToxicityModel, grammar: Transducer) -> np.ndarray:
    """Per text: log(1 + weight of its clauses), and the same per 100 words."""
    features = np.zeros((len(column), 2))
    tables = model.tables()
    for first, data, offsets in text_chunks(column):
        if not len(data):
            continue
        data = _lowered(data)
        letters = _LETTERS[data]
        begins = letters > 0
        begins[1:] &= letters[:-1] == 0
        edges = offsets[:-1][offsets[:-1] < len(data)]
        begins[edges] = letters[edges] > 0
        starts = np.flatnonzero(begins)
        text_of = np.searchsorted(offsets, starts, side="right") - 1
        last = np.append(starts[1:], len(data))
        hashes = np.zeros(len(starts), dtype=np.uint64)
        inside = np.ones(len(starts), dtype=bool)
        found = []
        for i in range(max(tables, default=0)):
            inside &= starts + i < last
            byte = letters[np.minimum(starts + i, len(data) - 1)]
            inside &= byte > 0
            hashes += np.where(inside, byte, 0) * _POWERS[i]
            if i + 1 in tables:
                known, parts, weights, whole, top = tables[i + 1]
                at = np.flatnonzero(inside & top[hashes >> np.uint64(48)])
                place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
                following = letters[np.minimum(starts[at] + i + 1, len(data) - 1)] * (starts[at] + i + 1 < last[at])
                good = (known[place] == hashes[at]) & (~whole[place] | (following == 0))
                found.append((at[good], parts[place[good]], weights[place[good]]))
        if not found:
            continue
        at, parts, weights = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(at, kind="stable")
        at, parts, weights = at[order], parts[order], weights[order]
        ends = np.flatnonzero(_CLAUSE_END[data])
        clause = np.searchsorted(ends, starts[at]) + text_of[at]
        tells = np.isin(clause, clause[parts < 2])
        total = np.zeros(len(offsets) - 1)
        state = previous = -1
        for c, text, part, weight in zip(clause[tells].tolist(), text_of[at[tells]].tolist(), parts[tells].tolist(), weights[tells].tolist(), strict=True):
            if c != previous:
                state, previous = 0, c
            state, out, factor = grammar.step(state, SPEAKING_PARTS[part])
            if out in ("insult", "threat"):
                total[text] += weight * factor
        words = np.bincount(text_of, minlength=len(total))
        features[first : first + len(total), 0] = np.log1p(total)
        features[first : first + len(total), 1] = np.log1p(100 * total / np.maximum(words, 20))
    return features


def built_in_entries() -> dict[str, tuple[str, float]]:
    return {word: (part, 1.0) for part, words in WORDS.items() for word in words.split()}


def telling_words(sample: DataFrame, least_texts: int = 4, least_share: float = 0.02, max_entries: int = 400) -> dict[str, tuple[str, float]]:
    """Words and word beginnings that occur in toxic texts far more often than
    in others, as insults. `sample` has `text` and `label`.

    Words are counted by text, then summed over their beginnings of 3 to 11
    letters. An entry needs `least_texts` toxic texts and `least_share` of them,
    more than a group of copies usually holds. Of nested beginnings with nearly
    the same count the longest stays.
    """
    sample = sample.dropDuplicates(["text"])
    texts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = texts.get(1, 0), texts.get(0, 0)
    if not toxic or not clean:
        return {}
    words = (
        sample.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
        .where(F.length("word") >= 3)
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    stems = F.transform(F.sequence(F.lit(3), F.least(F.length("word"), F.lit(LONGEST - 1))), lambda n: F.concat(F.substring("word", F.lit(1), n), F.lit("*")))
    whole = F.when(F.length("word") < LONGEST, F.array("word")).otherwise(F.array().cast("array<string>"))
    odds = (F.col("toxic") + 0.1) / toxic / ((F.col("clean") + 0.5) / clean)
    rows = (
        words.select(F.explode(F.concat(stems, whole)).alias("entry"), "toxic", "clean")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= max(least_texts, least_share * toxic)) & (odds >= 12))
        .withColumn("gain", F.col("toxic") * F.log(odds))
        .where("gain >= 15")
        .orderBy(F.desc("gain"), F.desc(F.length("entry")), "entry")
        .limit(4 * max_entries)
        .collect()
    )
    entries: dict[str, tuple[str, float]] = {}
    counts: dict[str, int] = {}
    for row in rows:
        stem = row["entry"].rstrip("*")
        if len(entries) < max_entries and not any(stem.startswith(e.rstrip("*")) or e.startswith(stem) and row["toxic"] <= 1.05 * counts[e] for e in entries):
            for longer in [e for e in entries if e.startswith(stem)]:
                entries.pop(longer)
            ratio = (row["toxic"] + 0.1) / toxic / ((row["clean"] + 0.5) / clean)
            entries[row["entry"]], counts[row["entry"]] = ("insult", min(1.0, math.log(ratio) / 4)), row["toxic"]
    return entries


def train_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn lexicon entries from one half of the sample (`text`, `label`,
    `half`) and the curve over clause weights from the other, so that words
    which only seemed to tell in the first half don't count for too much."""
    model = ToxicityModel(built_in_entries() | telling_words(sample.where("half = 0")))
    grammar = clause_grammar()

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = clause_features(pa.array(batch["text"], pa.string()), model, grammar)
            yield pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "label": batch["label"]})

    rows = sample.where("half = 1").select("text", "label").mapInPandas(features, "a double, b double, label int").toPandas()
    if rows["label"].nunique() == 2:
        # Balanced classes: rare toxic texts count as much as all others.
        y = rows["label"].to_numpy(float)
        copies = np.where(y == 1, max(1, round((y == 0).sum() / (y == 1).sum())), 1)
        x = rows[["a", "b"]].to_numpy()
        model.weights = tuple(fit_logistic(np.repeat(x, copies, axis=0), np.repeat(y, copies), penalty=0.1).tolist())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """(`doc_id`, `score`, `predicted`) for every row of `docs` (`doc_id`,
    `text`): the chance of being toxic, and 1 where it reaches `threshold`.
    Null, empty and wordless texts have no clause and get the lowest score."""
    use_small_batches(docs.sparkSession)
    grammar = clause_grammar()
    model = ToxicityModel(model.entries, model.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = clause_features(batch.column(1), model, grammar)
            score = 1 / (1 + np.exp(-np.clip(x @ np.array(model.weights[:2]) + model.weights[2], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_of_documents(spark: SparkSession, data_dir: str, max_labelled: int = 20_000) -> DataFrame:
    """Score all `documents`; learn from `labels.toxic` of two folds of three.
    Training uses `max_labelled` labelled documents at most."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1)
    model = train_toxicity(labelled_sample(docs, labels, "toxic", max_labelled))
    return score_toxicity(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
