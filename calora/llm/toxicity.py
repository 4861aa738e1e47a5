"""Toxicity scores learned by weak supervision.

1. Terms that mark toxic training documents are mined with grouped counts: a
   whole word, a stem with any ending, a stem with two different endings, or
   a few characters in a row where a script doesn't set words apart.
   A covering step then keeps only terms that explain documents which no
   earlier term explains, so the other words of an often-copied document
   don't get in. Each term is a lexicon voter; a few patterns vote as well.
2. A generative label model estimates from the votes how often each voter
   fires on toxic and on clean documents. Voters that err together count for
   less. It gives every training document a posterior probability.
3. A linear classifier is trained on these posteriors and scores whole texts.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calora.llm.tables import batch
from calora.operators.broadcast import bounded_broadcast

#: Labelled documents that training reads at most (expected number, chosen by a hash of doc_id).
TRAINING_DOCUMENTS = 20_000
STEM_LENGTHS = range(4, 9)
GRAM_LENGTHS = range(1, 5)
#: Toxic documents that a term must explain for each clean one that holds it.
CLEAN_COST = 3.0
COVER = 3
TOXIC_SCORE = 0.7
#: Share of labels that the label model takes to be right.
ANNOTATOR = 0.98

#: Vowel signs and accents that continue a word but are no letters.
_MARKS = "".join(c for c in map(chr, range(0x300, 0x10000)) if unicodedata.category(c) in ("Mn", "Mc"))
_WORD = re.compile(rf"[^\W\d_]+(?:[{_MARKS}]+[^\W\d_]*)*")
_INSIDE = re.compile(rf"[^\W\d_]|[{_MARKS}]")
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese, and Korean, which joins particles to short words.
_UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
    "\uac00-\ud7af\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]+"
)
_SHOUTING = re.compile(r"\b[A-Z]{4,}\b(?:\W+\b[A-Z]{4,}\b){2}")
_EXCLAIMING = re.compile(r"!{2,}")
PATTERNS = 4


def terms(words: set[str]) -> set[str]:
    """The terms that a set of lower-case words holds: ``word.``, ``stem+`` and, with two endings, ``stem++``.

    ``characters*`` stands for characters anywhere in a run of an unspaced script.
    """
    endings = Counter(w[:n] for w in words for n in STEM_LENGTHS if len(w) > n)
    found = {f"{stem}+" for stem in endings} | {f"{stem}++" for stem, n in endings.items() if n > 1}
    runs = {run for w in words if not w.isascii() for run in _UNSPACED.findall(w)}
    found |= {f"{run[k : k + n]}*" for run in runs for n in GRAM_LENGTHS for k in range(len(run) - n + 1)}
    return found | {f"{w}." for w in words}


def patterns(text: str | None) -> tuple[bool, bool]:
    """Whether a text shouts (three words in capitals in a row) and whether it exclaims."""
    return bool(text and _SHOUTING.search(text)), bool(text and _EXCLAIMING.search(text))


def all_patterns(fired: int, text: str | None) -> tuple[bool, ...]:
    """The pattern votes of a text in which so many terms fired: two terms, five terms, shouting, exclaiming."""
    return fired >= 2, fired >= 5, *patterns(text)


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall(text.lower())) if text else set()


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms, and the linear classifier's weights: one per term, one per pattern, and the bias."""

    lexicon: tuple[str, ...]
    weights: tuple[float, ...]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        voters, terms, rest = Voters(self.lexicon), self.weights[: len(self.lexicon)], self.weights[len(self.lexicon) :]
        sums = np.full(len(texts), rest[-1])
        for k, text in enumerate(texts):
            if text:
                places = voters.fired(text.lower())
                sums[k] += sum(terms[p] for p in places) + sum(w for w, on in zip(rest, all_patterns(len(places), text)) if on)
        return 1 / (1 + np.exp(-sums))


class Voters:
    """The lexicon voters."""

    def __init__(self, lexicon: tuple[str, ...]):
        import ahocorasick

        self.places = {term: k for k, term in enumerate(lexicon)}
        self.automaton = ahocorasick.Automaton()
        for stem in {term.rstrip(".+*") for term in lexicon}:
            self.automaton.add_word(stem, len(stem))
        if lexicon:
            self.automaton.make_automaton()

    def fired(self, text: str) -> list[int]:
        """Places of the lexicon's terms that a lower-case text holds."""
        words, found = set(), set()
        for end, length in self.automaton.iter(text) if self.places else ():
            start = end - length + 1
            found.add(f"{text[start : end + 1]}*")
            if (not start or not _INSIDE.match(text, start - 1)) and (word := _WORD.match(text, start)):
                words.add(word[0])
        return sorted(self.places[term] for term in (terms(words) | found) & self.places.keys())


def _vocabularies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words, sorted, so that copies become equal."""
    for rows in batches:
        yield batch(words=pa.array([" ".join(sorted(words_of(t))) for t in rows.column(0).to_pylist()], pa.string()), toxic=rows.column(1))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Clean and toxic vocabularies with each term, and a combined hash that tells which ones they are."""
    counts: dict[str, list[int]] = {}
    for rows in batches:
        for words, toxic in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
            key = int.from_bytes(hashlib.blake2b(words.encode(), digest_size=8, salt=bytes([toxic])).digest(), "little", signed=True)
            for term in terms(set(words.split())):
                count = counts.setdefault(term, [0, 0, 0])
                count[toxic] += 1
                count[2] ^= key
        if len(counts) > 500_000:
            yield _counted(counts)
            counts = {}
    if counts:
        yield _counted(counts)


def _counted(counts: dict[str, list[int]]) -> pa.RecordBatch:
    clean, toxic, holders = np.array(list(counts.values()), np.int64).T
    return batch(term=list(counts), clean=clean, toxic=toxic, holders=holders)


def candidate_terms(sample: DataFrame) -> tuple[str, ...]:
    """The terms of ``sample`` (``text``, ``toxic``) that most mark toxic texts, best first.

    Texts with the same words count once, so copies give their words no weight.
    Of terms that occur in exactly the same texts, the covering step can use
    only ``COVER``; the others take no places from the rest.
    """
    distinct = sample.mapInArrow(_vocabularies, "words string, toxic int").distinct()
    counts = distinct.mapInArrow(_term_counts, "term string, clean long, toxic long, holders long").groupBy("term")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.bit_xor("holders").alias("holders"))
    alike = Window.partitionBy("clean", "toxic", "holders").orderBy(F.desc(F.length("term")), F.desc("term"))
    top = (
        counts.where("toxic >= 2 AND toxic > clean")
        .withColumn("place", F.row_number().over(alike))
        .where(F.col("place") <= COVER)
        .orderBy(F.desc(F.col("toxic") - F.col("clean")), F.desc(F.length("term")), "term")
        .collect()
    )
    return tuple(row["term"] for row in top)


def _found_terms(candidates: tuple[str, ...]):
    places = {term: k for k, term in enumerate(candidates)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = rows.column(0).to_pylist()
            found = [sorted(places[x] for x in terms(words_of(t)) & places.keys()) for t in texts]
            shouting, exclaiming = np.array([patterns(t) for t in texts], bool).reshape(-1, 2).T
            yield batch(toxic=rows.column(1), found=pa.array(found, pa.list_(pa.int32())), shouting=shouting, exclaiming=exclaiming)

    return run


def covering(toxic: np.ndarray, found: list[np.ndarray], candidates: tuple[str, ...]) -> list[int]:
    """Greedy choice of terms: each must explain toxic documents that the earlier ones leave open.

    A document stays open until ``COVER`` terms explain it, so that a term is
    found even if it mostly appears beside others. Documents with the same label and the same terms count once.
    """
    kinds = dict.fromkeys((bool(y), tuple(f.tolist())) for y, f in zip(toxic, found))
    toxic = np.array([y for y, _ in kinds], bool)
    rows = np.repeat(np.arange(len(kinds)), [len(f) for _, f in kinds])
    columns = np.array([k for _, f in kinds for k in f], np.int64)
    clean = np.bincount(columns[~toxic[rows]], minlength=len(candidates))
    lengths = np.array([len(c) for c in candidates])
    left, chosen = toxic * COVER, []
    used = np.zeros(len(candidates), bool)
    while len(chosen) < len(candidates):
        gain = np.bincount(columns[left[rows] > 0], minlength=len(candidates)) - CLEAN_COST * clean
        gain[used] = 0
        if gain.max() <= (0 if (left == COVER).any() else COVER):
            break
        best = int(np.lexsort((lengths, gain))[-1])  # of equal gains, the longest term
        chosen.append(best)
        used[best] = True
        left[rows[columns == best]] -= 1
    return chosen


def label_posteriors(votes: np.ndarray, annotated: np.ndarray, times: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior probability of the hidden label behind each row of votes, which stands for ``times`` documents.

    The annotator is a voter of known reliability. Any other voter that
    doesn't fire abstains; one more calls a text clean if no term fires. Expectation maximisation finds how often each fires on
    either class. What voters do alike beyond the label, measured as the
    correlation of their residuals, divides their weight.
    """
    votes = np.column_stack([votes, ~votes[:, : votes.shape[1] - PATTERNS].any(axis=1)])
    annotator = np.where(annotated, 1, -1) * np.log(ANNOTATOR / (1 - ANNOTATOR))
    prior = np.clip(np.average(annotated, weights=times), 0.001, 0.999)
    posterior = np.where(annotated, ANNOTATOR, 1 - ANNOTATOR)
    for _ in range(rounds):
        toxic, clean = posterior * times, (1 - posterior) * times
        on_toxic = (toxic @ votes + 0.01) / (toxic.sum() + 1)
        on_clean = (clean @ votes + 0.01) / (clean.sum() + 1)
        residuals = votes - np.outer(posterior, on_toxic) - np.outer(1 - posterior, on_clean)
        residuals *= np.sqrt(times)[:, None]
        spread = np.sqrt((residuals**2).sum(axis=0)) + 1e-9
        alike = np.clip(residuals.T @ residuals / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(alike, 0)
        weight = 1 / (1 + np.where(alike > 0.1, alike, 0).sum(axis=1))
        odds = np.log(prior / (1 - prior)) + annotator + votes @ (weight * np.log(on_toxic / on_clean))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def linear_classifier(votes: np.ndarray, target: np.ndarray, times: np.ndarray, ridge: float = 0.05, rounds: int = 30) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; a row counts ``times`` times, and the last weight is the bias."""
    x = np.column_stack([votes, np.ones(len(votes))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (times * (p - target)) + penalty * weights
        curve = (x * (times * (p * (1 - p) + 1e-9))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step * min(1, 5 / (np.abs(step).max() + 1e-12))
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the documents (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic`` 0 or 1) names.

    Rows with a NULL label teach nothing. Without a single toxic document the
    model scores every text 0.01. Only ``TRAINING_DOCUMENTS`` labelled
    documents are read. Word counts over them are grouped by Spark; the driver
    receives the terms that mark toxic ones and where they occur, which that
    number bounds.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    total = known.count()
    if total > TRAINING_DOCUMENTS:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int((1 << 20) * TRAINING_DOCUMENTS / total))
    sample = docs.select("doc_id", "text").join(bounded_broadcast(known), "doc_id").select("text", "toxic")
    candidates = candidate_terms(sample)
    rows = sample.mapInArrow(_found_terms(candidates), "toxic int, found array<int>, shouting boolean, exclaiming boolean").toArrow()
    toxic = rows["toxic"].to_numpy().astype(bool)
    found = [np.array(f, np.int64) for f in rows["found"].to_pylist()]
    if not toxic.any():
        return ToxicityModel((), (*[0.0] * PATTERNS, float(np.log(0.01 / 0.99))))
    chosen = covering(toxic, found, candidates)
    lexicon = tuple(candidates[k] for k in chosen)
    column = {k: i for i, k in enumerate(chosen)}
    kept = [tuple(column[k] for k in places.tolist() if k in column) for places in found]
    kinds = Counter(zip(toxic.tolist(), kept, rows["shouting"].to_pylist(), rows["exclaiming"].to_pylist()))
    votes = np.zeros((len(kinds), len(lexicon) + PATTERNS))
    for row, (_, places, *rest) in zip(votes, kinds):
        row[list(places)] = 1
        row[len(lexicon) :] = len(places) >= 2, len(places) >= 5, *rest
    times = np.array(list(kinds.values()), float)
    posterior = label_posteriors(votes, np.array([label for label, *_ in kinds]), times)
    return ToxicityModel(lexicon, tuple(linear_classifier(votes, posterior, times).tolist()))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Score (0 to 1) of a whole text. NULL and empty texts get the score of a text without any vote."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()), pa.float64())

    return F.arrow_udf(score, "double")(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``TOXIC_SCORE`` on) of every row's whole text.
    """
    scored = docs.select("doc_id", toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
