"""Toxicity of texts by a weighted finite-state pattern grammar.

Words are read as symbols: insult, threat, target, negation, speech verb or
plain word. Four small transducers rewrite the symbols of a clause: negation
turns a following insult into a denied one, reported speech turns it into a
quoted one, a target makes it aimed, and the last one gives weights. Composed
into one machine, they score clauses rather than isolated words.

The insult lexicon is a short list of common words and, beside it, stems
learned from labelled documents: word beginnings found almost only in toxic ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpilot.llm.tables import held_out, labelled_sample, map_slices, read

#: Common insults in English, German, French and Spanish.
INSULTS = """idiot idiots moron morons stupid loser losers scum worthless pathetic disgusting trash clown dumb imbecile
jerk coward trottel dummkopf abschaum widerlich imbécile crétin minable idiota imbécil estúpido estúpida basura""".split()
THREATS = "kill murder hurt destroy beat shoot stab töten umbringen tuer frapper matar golpear".split()
TARGETS = "you your he she they him her them du ihr sie er tu vous il elle ils tú usted él ella ellos".split()
NEGATIONS = "not never no isn't aren't wasn't nicht kein keine nie pas jamais nunca".split()
SPEECH = "said says wrote writes called calls quoted claimed sagte schrieb nannte dit écrit dijo escribió llamó".split()

#: Labelled documents to learn from, at most.
SAMPLE_ROWS = 12_000
FOLD = (5, 0)
THRESHOLD = 0.5
#: How fast the score rises with the weight: one plain insult gives 0.55.
STEEPNESS = 0.8
#: Least weight of clauses that add up, and the words that weights are added up over; longer texts count by their average.
MIN_CLAUSE = 0.5
SPAN_WORDS = 200
_STEM_CHARS = range(3, 13)

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")


class Transducer(NamedTuple):
    """Deterministic: (state, symbol) leads to (state, written symbol, weight).

    Symbols without an arc pass unchanged; (state, None) names the state they lead to.
    """
    arcs: dict

    def step(self, state: int, symbol: str) -> tuple[int, str, float]:
        return self.arcs.get((state, symbol)) or (self.arcs.get((state, None), state), symbol, 0.0)


def compose(first: Transducer, second: Transducer, symbols: set[str]) -> Transducer:
    """One machine that feeds what ``first`` writes to ``second``; weights add up."""
    arcs, todo, done = {}, [(0, 0)], {(0, 0): 0}
    while todo:
        pair = todo.pop()
        for symbol in symbols:
            a, middle, one = first.step(pair[0], symbol)
            b, out, two = second.step(pair[1], middle)
            if (a, b) not in done:
                done[a, b] = len(done)
                todo.append((a, b))
            arcs[done[pair], symbol] = (done[a, b], out, one + two)
    return Transducer(arcs)


def grammar() -> Transducer:
    """The composed machine over the symbols insult, threat, target, not, said and word."""
    # A negation reaches the next two words.
    negation = Transducer({
        (0, "not"): (2, "word", 0.0), (1, "not"): (2, "word", 0.0), (2, "not"): (2, "word", 0.0),
        (2, "insult"): (0, "denied", 0.0), (1, "insult"): (0, "denied", 0.0),
        (2, "threat"): (0, "denied", 0.0), (1, "threat"): (0, "denied", 0.0),
        (2, None): 1, (1, None): 0})
    # A speech verb reaches the end of its clause.
    speech = Transducer({(0, "said"): (1, "word", 0.0), (1, "insult"): (1, "quoted", 0.0), (1, "threat"): (1, "quoted", 0.0)})
    # A target counts before and after the insult or threat.
    aim = Transducer({
        (0, "target"): (1, "word", 0.0), (0, "insult"): (2, "insult", 0.0), (0, "threat"): (3, "threat", 0.0),
        (1, "insult"): (1, "aimed_insult", 0.0), (1, "threat"): (1, "aimed_threat", 0.0),
        (2, "target"): (1, "word", 0.5), (3, "target"): (1, "word", 1.3)})
    weights = Transducer({(0, symbol): (0, symbol, weight) for symbol, weight in {
        "insult": 1.0, "aimed_insult": 1.5, "threat": 0.2, "aimed_threat": 1.5, "denied": 0.2, "quoted": 0.4}.items()})
    symbols = {"insult", "threat", "target", "not", "said", "word"}
    return compose(compose(compose(negation, speech, symbols), aim, symbols), weights, symbols)


class Scorer:
    """Scores texts with the grammar and a lexicon of insult stems (stem to weight)."""

    def __init__(self, stems: dict[str, float]):
        self.machine = grammar()
        self.symbols = {w: s for s, words in (("said", SPEECH), ("not", NEGATIONS), ("target", TARGETS), ("threat", THREATS), ("insult", INSULTS)) for w in words}
        self.stems = stems
        whole = "|".join(map(re.escape, sorted(INSULTS + THREATS)))
        begun = "|".join(map(re.escape, sorted(stems, key=lambda s: (-len(s), s))))
        self.hit = re.compile(rf"(?<!\w)(?:(?:{whole})(?!\w)" + (rf"|(?:{begun})" if begun else "") + ")")

    def symbol(self, word: str) -> tuple[str, float]:
        if word in self.symbols:
            return self.symbols[word], 1.0
        for n in _STEM_CHARS:
            if (weight := self.stems.get(word[:n])) and len(word) >= n:
                return "insult", weight
        return "word", 0.0

    def clause_weight(self, clause: str) -> float:
        state, total = 0, 0.0
        for word in _WORD.findall(clause):
            symbol, sure = self.symbol(word)
            state, _, weight = self.machine.step(state, symbol)
            total += weight * (sure if symbol == "insult" else 1.0)
        return total

    def __call__(self, text: str) -> float:
        """From 0 to 1, by the weight of the different clauses per ``SPAN_WORDS`` words, so that length alone makes no text toxic."""
        text, at, matched = text.lower(), 0, set()
        while hit := self.hit.search(text, at):
            start = max(text.rfind(mark, at, hit.start()) for mark in ".!?;:\n") + 1
            end = _CLAUSE_END.search(text, hit.end())
            at, start = (end.start() if end else len(text)), max(start, at)
            matched.add(text[start:at].strip())
        weights = sorted(map(self.clause_weight, matched), reverse=True)
        # Weak clauses, such as quoted or denied insults, do not add up.
        total = sum(weight for weight in weights if weight >= MIN_CLAUSE) or max(weights, default=0.0)
        return 1 - math.exp(-STEEPNESS * total / max(1.0, len(text.split()) / SPAN_WORDS)) if total else 0.0


def _stem_counts():
    def work(_, texts, labels):
        counts = defaultdict(lambda: [0, 0])
        for text, label in zip(texts, labels, strict=True):
            words = set(_WORD.findall(text.lower()))
            for stem in {word[:n] for word in words for n in _STEM_CHARS if n <= len(word)}:
                counts[stem][label] += 1
        # Stems of clean documents alone matter to no choice.
        return list(counts), [c[1] for c in counts.values()], [c[0] for c in counts.values()]
    return work


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Word beginnings found almost only in toxic documents of ``sample`` (doc_id, text, label), with weights up to 1.

    The weight follows how unlikely such a count would be by chance. Of nested
    stems with nearly the same documents, the longest is taken.
    """
    totals = Counter({r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()})
    if not totals[1] or not totals[0]:
        return {}
    counted = map_slices(sample, _stem_counts, "stem string, toxic long, clean long")
    pure = (counted.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where("toxic >= 3 and toxic >= 9 * clean"))
    found = {r["stem"]: (r["toxic"], r["clean"]) for r in pure.collect()}
    log_rate = math.log10(totals[1] / (totals[0] + totals[1]))
    chosen = {}
    longest = defaultdict(int)
    for stem, (toxic, _) in found.items():
        longest[stem[:-1]] = max(longest[stem[:-1]], toxic)
    for stem in sorted(found, key=lambda s: (len(s), s)):
        toxic, clean = found[stem]
        if longest[stem] >= 0.9 * toxic or any(stem[:n] in chosen for n in _STEM_CHARS if n < len(stem)):
            continue
        chance = toxic * log_rate + math.log10(math.comb(toxic + clean, clean))
        chosen[stem] = min(1.0, -chance / 8)
    return chosen


def scores(docs: DataFrame, stems: dict[str, float]) -> DataFrame:
    """(doc_id, score) per row of ``docs``; a null or empty text scores 0."""
    def make():
        score = Scorer(stems)
        return lambda ids, texts: (ids, [score(t) if t else 0.0 for t in texts])

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, score double")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the grammar, with stems learned from ``labels``, does not find toxic."""
    stems = learn_stems(labelled_sample(docs, labels, "toxic", FOLD, SAMPLE_ROWS))

    def make():
        score = Scorer(stems)
        return lambda *columns: _kept(columns, [not t or score(t) < THRESHOLD for t in columns[at]])

    at = docs.columns.index("text")
    return map_slices(docs, make, docs.schema)


def _kept(columns, keep: list[bool]):
    return [[value for value, stays in zip(column, keep, strict=True) if stays] for column in columns]


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of the held-out fold are not learned from."""
    docs = read(spark, tables_dir, "documents")
    stems = learn_stems(labelled_sample(docs, read(spark, tables_dir, "labels"), "toxic", FOLD, SAMPLE_ROWS))
    return scores(docs, stems).select(
        "doc_id", held_out(FOLD).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
