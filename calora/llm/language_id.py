"""Language identification that weighs a page's text against what is known of its address.

A page's posterior combines the likelihood of its text under a byte-trigram
model of each language, the language that its markup declares, and a prior of
its host. The host's prior comes from the texts of its other pages and is
smoothed towards that of its address suffix, and that towards all pages. How
far declarations can be trusted is estimated from the pages as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calora.llm.tables import batch, text_bytes, written
from calora.operators.broadcast import bounded_broadcast

#: Texts per language that training reads (expected number, chosen by a hash).
TRAINING_TEXTS = 1_000
BINS = 1 << 14
#: A text counts as no more than so many independent trigrams.
EVIDENCE = 60
#: Pages' worth of trust in the wider level when a host's or suffix's prior is smoothed.
SMOOTHING = 5.0
UNKNOWN = "und"
#: The two-letter codes of ISO 639-1.
TWO_LETTER_CODES = """
aa ab ae af ak am an ar as av ay az ba be bg bi bm bn bo br bs ca ce ch co cr cs cu cv cy da de dv dz ee el en eo es et
eu fa ff fi fj fo fr fy ga gd gl gn gu gv ha he hi ho hr ht hu hy hz ia id ie ig ii ik io is it iu ja jv ka kg ki kj kk
kl km kn ko kr ks ku kv kw ky la lb lg li ln lo lt lu lv mg mh mi mk ml mn mr ms mt my na nb nd ne ng nl nn no nr nv ny
oc oj om or os pa pi pl ps pt qu rm rn ro ru rw sa sc sd se sg si sk sl sm sn so sq sr ss st su sv sw ta te tg th ti tk
tl tn to tr ts tt tw ty ug uk ur uz ve vi vo wa wo xh yi yo za zh zu
""".split()
#: ISO 639-3 codes of written languages without a two-letter code.
THREE_LETTER_CODES = "arz ast bho ceb chr ckb fil gsw haw hsb ilo lij mai nds nso pap sat scn tpi war yue".split()
_CHUNK = 1 << 20


def trigrams(data: np.ndarray) -> np.ndarray:
    """Hash of every three bytes in a row, with A-Z as a-z and all digits and marks below them alike."""
    data = data.astype(np.uint32)
    data = np.where((data >= 65) & (data <= 90), data + 32, np.where(data < 65, 32, data))
    return (data[:-2] * 7919 + data[1:-1] * 104729 + data[2:] * 1299709 >> 5) % BINS


def _sums(column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the table's columns over each text's trigrams, and their number."""
    data, offsets = text_bytes(column)
    by_bin = np.ascontiguousarray(table.T)
    out, sizes = np.zeros((len(column), len(table))), np.maximum(np.diff(offsets) - 2, 0)
    for i in range(len(column)):
        for start in range(offsets[i], offsets[i + 1] - 2, _CHUNK):
            found = np.bincount(trigrams(data[start : min(start + _CHUNK + 2, offsets[i + 1])]), minlength=BINS)
            held = np.flatnonzero(found)
            out[i] += found[held] @ by_bin[held]
    return out, sizes


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and the log-probability of every trigram bin in each."""

    languages: tuple[str, ...]
    log_probability: np.ndarray


def train_languages(pages: DataFrame) -> LanguageModel:
    """Learn trigram frequencies from ``text`` by the language that pages themselves declare (``declared``).

    Every declared language with a text of at least one trigram is learned.
    The less text a language has, the flatter its frequencies are, so a
    rarely declared one doesn't win over others by chance.
    """
    known = pages.where("declared <> '' AND octet_length(text) > 2")
    counts = known.groupBy("declared").count().collect()
    languages = tuple(sorted(row["declared"] for row in counts))
    if not languages:
        return LanguageModel((), np.zeros((0, BINS)))
    share = F.create_map(*[F.lit(x) for row in counts for x in (row["declared"], TRAINING_TEXTS / row["count"])])
    picked = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("declared")] * (1 << 20)
    places = {name: k for k, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BINS), np.int64)
        for rows in batches:
            for name, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                total[places[name]] += np.bincount(trigrams(np.frombuffer(text.encode(), np.uint8)), minlength=BINS)
        language, place = np.nonzero(total)
        yield batch(language=language.astype(np.int32), place=place.astype(np.int32), n=total[language, place])

    sample = known.where(picked).select("declared", "text")
    rows = sample.mapInArrow(count, "language int, place int, n long").groupBy("language", "place").agg(F.sum("n").alias("n")).toArrow()
    total = np.full((len(languages), BINS), 0.1)
    total[rows["language"].to_numpy(), rows["place"].to_numpy()] += rows["n"].to_numpy()
    return LanguageModel(languages, np.log(total / total.sum(axis=1, keepdims=True)))


def _normal(weights: np.ndarray) -> np.ndarray:
    """Turn each row's log-weights into probabilities."""
    shares = np.exp(weights - weights.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def _by_text(model: LanguageModel):
    """Probability of every language by the text alone; all zero if no language makes the text readable."""

    def shares(texts: pa.Array) -> pa.Array:
        sums, sizes = _sums(texts, model.log_probability)
        mean = sums / np.maximum(sizes, 1)[:, None]
        readable = (sizes > 0) & (mean.max(axis=1) > -np.log(BINS))  # else no better than random bytes
        found = _normal(mean * np.minimum(sizes, EVIDENCE)[:, None]) * readable[:, None]
        return pa.array(list(found), pa.list_(pa.float64()))

    return F.arrow_udf(shares, "array<double>")


def _decided(names: tuple[str, ...]):
    """Weigh each page's text against its declaration and its host's other pages."""
    known = np.array([*names, UNKNOWN], object)

    def decide(*evidence: pa.Array) -> pa.Array:
        text, pages, wider, declarations = (c.flatten().to_numpy(zero_copy_only=False).reshape(len(c), len(names)) for c in evidence)
        readable = text.any(axis=1)
        prior = (np.maximum(pages - text, 0) + SMOOTHING * wider) / (pages.sum(axis=1, keepdims=True) + SMOOTHING)
        posterior = _normal(np.log(np.maximum(text, 1e-300)) + np.log(np.maximum(prior, 1e-6)) + np.log(declarations))
        columns = (
            pa.array(known[np.where(readable, posterior.argmax(axis=1), -1)], pa.string()),
            pa.array(np.where(readable, posterior.max(axis=1), 0.0)),
            pa.array(known[np.where(readable, text.argmax(axis=1), -1)], pa.string()),
        )
        return pa.StructArray.from_arrays(columns, ["language", "confidence", "text_language"])

    return F.arrow_udf(decide, "language string, confidence double, text_language string")


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every row of ``pages`` (``id``, ``text``, ``host`` and ``declared``).

    Returns ``id``, ``language``, ``confidence``, ``text_language`` (by the
    text alone), ``declared`` and ``host``. A text without any readable
    language, NULL and empty texts included, is ``und`` with confidence 0.
    NULL hosts and declarations count as unknown. A row per row: repeated ids
    stay repeated.
    """
    names = model.languages
    filled = pages.select("id", "text", *(F.coalesce(c, F.lit("")).alias(c) for c in ("host", "declared")))
    if not names:
        return filled.select("id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("confidence"), F.lit(UNKNOWN).alias("text_language"), "declared", "host")
    scored = written(filled.select("id", "host", "declared", _by_text(model)("text").alias("by_text")), "evidence")
    scored = scored.withColumn("suffix", F.substring_index("host", ".", -1))

    def level(*keys: str) -> DataFrame:
        sums = F.array(*(F.coalesce(F.sum(F.col("by_text")[k]), F.lit(0.0)) for k in range(len(names))))
        return scored.groupBy(*keys).agg(sums.alias("_".join((*keys, "pages")) if keys else "all_pages"))

    def smoothed(counts: str, wider: Column) -> Column:
        total = F.aggregate(F.col(counts), F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counts, wider, lambda n, w: (n + SMOOTHING * w) / (total + SMOOTHING))

    even = F.array(*[F.lit(1 / len(names))] * len(names))
    suffixes = level("suffix").join(F.broadcast(level())).select("suffix", smoothed("suffix_pages", smoothed("all_pages", even)).alias("suffix_prior"))
    declarations = F.zip_with("declared_pages", "all_pages", lambda n, a: (n + 0.5) / (a + 1))
    trust = level("declared").where(F.col("declared").isin(*names)).join(F.broadcast(level())).select(
        "declared", declarations.alias("declarations")
    )
    joined = (
        scored.join(bounded_broadcast(level("host")), "host")
        .join(bounded_broadcast(suffixes), "suffix")
        .join(F.broadcast(trust), "declared", "left")
    )
    undeclared = F.array(*[F.lit(1.0)] * len(names))
    found = _decided(names)("by_text", "host_pages", "suffix_prior", F.coalesce("declarations", undeclared))
    return joined.select("id", found.alias("found"), "declared", "host").select("id", "found.*", "declared", "host")


def page_text(html: Column) -> Column:
    """Text of a page without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def language_code(tag: Column) -> Column:
    """Lower-case language code of a tag such as ``en-GB``; empty if it names no listed language.

    A model grows with the number of declared codes, and corpora hold thousands
    of mistyped and made-up ones; pages with those count as undeclared.
    """
    code = F.lower(F.regexp_extract(tag, r"^\s*([A-Za-z]{2,3})(?![A-Za-z0-9])", 1))
    return F.when(code.isin(TWO_LETTER_CODES + THREE_LETTER_CODES), code).otherwise("")


def declared_language(html: Column) -> Column:
    """Language code of the root element's ``lang`` attribute; empty without one."""
    return language_code(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1))
