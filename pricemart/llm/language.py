"""Identify the language of texts by weighing all evidence there is.

A text's letters speak for some languages more than for others. So do the
language a page declares, the suffix of its address and what the other pages
of its host are written in. Bayes' rule adds them up: the likelihood of the
letters, of the declaration and of the suffix, and the host's own mix of
languages as the prior. Hosts with few pages lean on their domain, and domains
on the whole corpus. How far a declaration or a suffix can be trusted is
counted in the corpus as well. Texts whose letters fit no known language are
set apart first: nothing else can make them one of these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.llm import hashing
from pricemart.session import ensure_checkpoint_dir

#: Letter triples are hashed to this many features.
FEATURES = 1 << 15
#: A host or domain with this many pages counts as much as what stands above it.
SMOOTHING = 20.0
#: The language of texts that fit none of the known ones.
OTHER = "other"
_LETTER = hashing.char_class(inside=bytes(range(97, 123)) + bytes(range(128, 256)))
#: Parts of a page that are not its text.
MARKUP = r"(?s)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>"


@dataclass(frozen=True)
class LetterModel:
    """Log-likelihood of each letter triple in each language.

    ``known`` has each triple's likelihood in the language where it is most
    common. A text with less than ``floor`` of it per letter is in none.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    known: np.ndarray
    floor: float

    def scores(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the log-likelihood by language, its number of letters and whether they fit a language."""
        triples, begins, letters = _triples(texts)
        ends, starts = begins[1:] - 1, begins[:-1] - 1
        counted = np.append(0, np.cumsum(letters))
        sums = [np.append(0.0, np.cumsum(row[triples], dtype=np.float64)) for row in self.table]
        fit, n = np.append(0.0, np.cumsum(self.known[triples] * letters, dtype=np.float64)), counted[ends] - counted[starts]
        return np.stack([(s[ends] - s[starts]) / 3 for s in sums], axis=1), n, fit[ends] - fit[starts] >= self.floor * n


def _triples(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    buffer, begins = hashing.lay_out(texts)
    buffer = hashing.LOWER[buffer]
    wide = np.append(buffer, [10, 10]).astype(np.uint32)
    mixed = (wide[:-2] * np.uint32(0x9E3779B1)) ^ (wide[1:-1] * np.uint32(0x85EBCA77)) ^ (wide[2:] * np.uint32(0xC2B2AE3D))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(17), begins, _LETTER[buffer]


def fit_letters(labelled: DataFrame, sample: int = 4_000, text: str = "text", language: str = "lang") -> LetterModel:
    """Learn a letter model from different texts of each language: all, or about ``sample`` picked by hash.

    Where no row has both a text and a language, no text fits the model.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(F.col(language).alias("language"), F.col(text).alias("text"))
    rows = rows.withColumn("pick", F.xxhash64("text"))
    # Hashes are spread evenly, so a language's share of them up to a bound is known beforehand.
    share = F.least(F.lit(1.0), sample / F.count("*"))
    bounds = rows.select("language", "pick").distinct().groupBy("language").agg((share * 2.0**64 - 2.0**63).alias("bound"))
    picked = rows.join(F.broadcast(bounds), "language").where(F.col("pick") <= F.col("bound"))
    picked = picked.groupBy("language", "pick").agg(F.first("text").alias("text")).select("language", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()
            for name in sorted(set(names)):
                found = np.bincount(_triples([t for t, n in zip(texts, names) if n == name])[0], minlength=FEATURES)
                held = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(held), pa.string()), pa.array(held), pa.array(found[held])], names=["language", "triple", "n"])

    counts = picked.mapInArrow(count, "language string, triple long, n long").groupBy("language", "triple").agg(F.sum("n").alias("n")).toArrow()
    if not len(counts):
        return LetterModel((OTHER,), np.zeros((1, FEATURES), np.float32), np.zeros(FEATURES, np.float32), 1.0)
    names, language_of = np.unique(counts["language"].to_numpy().astype(str), return_inverse=True)
    languages = tuple(names.tolist())
    seen = np.zeros((len(languages), FEATURES), dtype=np.int64)
    seen[language_of, counts["triple"].to_numpy()] = counts["n"].to_numpy()
    table = np.log((seen + 0.5) / (seen + 0.5).sum(axis=1, keepdims=True))
    # The floor lies halfway between labelled texts and letters never seen in any.
    unseen = float(np.log(0.5 / (seen + 0.5).sum()))
    typical = float((seen * table).sum() / max(1, seen.sum()))
    known = np.where(seen > 0, table, unseen).max(axis=0)
    return LetterModel(languages, table.astype(np.float32), known.astype(np.float32), (typical + unseen) / 2)


def identify_language(rows: DataFrame, model: LetterModel, row_id: str, text: str, host: Column, declared: Column | None = None, least: float = 0.5) -> DataFrame:
    """The most probable language of each text: ``row_id``, ``language``, ``probability``, ``accepted``.

    ``host`` is the address a text comes from, e.g. ``blog.example.org``; its
    last two parts are the domain, its last part the suffix. ``declared`` is
    the language a page says it is in. Either may be null and then says
    nothing. A text whose letters fit no language of the model is in the
    language ``other``, without a probability, and not accepted. Any other
    text is accepted if it has letters and its language a probability of
    ``least`` or more. Null and empty texts have none:
    their language is the host's most common one, and they are not accepted.
    Null and repeated identifiers have a row each. Other columns are left out.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    known, names = rows.sparkSession.sparkContext.broadcast(model), model.languages
    scored = rows.select(
        F.col(row_id).alias("id"), F.lower(host.cast("string")).alias("host"),
        (F.lower(F.substring(declared.cast("string"), 1, 2)) if declared is not None else F.lit(None).cast("string")).alias("declared"),
        F.col(text).cast("string").alias("text"),
    ).mapInArrow(_score(known), f"id {dict(rows.dtypes)[row_id]}, host string, declared string, letters long, fits boolean, best int, scores array<double>")
    scored = scored.withColumns({"domain": F.substring_index("host", ".", -2), "suffix": F.when(F.contains("host", F.lit(".")), F.substring_index("host", ".", -1))}).checkpoint()
    counted = scored.where("letters > 0 and fits")
    totals = counted.agg(*_by_language(names)).first()
    totals = np.array([n or 0 for n in totals], dtype=float) + 1
    overall = (totals / totals.sum()).tolist()
    domains = _counts(counted, "domain", names).select("domain", *(_smoothed(i, len(names), F.lit(p)).alias(f"d{i}") for i, p in enumerate(overall)))
    hosts = _counts(counted, "host", names).withColumn("domain", F.substring_index("host", ".", -2)).join(domains, "domain")
    hosts = hosts.select("host", F.array(*(F.log(_smoothed(i, len(names), F.col(f"d{i}"))) for i in range(len(names)))).alias("prior"))
    out = scored.join(hosts, "host", "left")
    evidence = [F.coalesce("prior", F.array(*(F.lit(float(np.log(p))) for p in overall))), F.col("scores")]
    for key in ("declared", "suffix"):
        rest = sum(F.col(f"n{i}") for i in range(len(names))) / float(totals.sum())
        likely = F.array(*(F.log((F.col(f"n{i}") + SMOOTHING * rest) / (totals[i].item() + SMOOTHING)) for i in range(len(names))))
        out = out.join(_counts(counted, key, names).select(key, likely.alias(f"by_{key}")), key, "left")
        evidence.append(F.coalesce(f"by_{key}", F.array(*[F.lit(0.0)] * len(names))))
    total = F.array(*(sum((e[i] for e in evidence[1:]), evidence[0][i]) for i in range(len(names))))
    out = out.select("id", "letters", "fits", total.alias("total")).withColumn("most", F.array_max("total"))
    probability = 1 / F.aggregate("total", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("most")))
    language = F.array(*map(F.lit, names))[F.array_position("total", F.col("most")).cast("int") - 1]
    return out.select(
        F.col("id").alias(row_id), F.when(F.col("fits"), language).otherwise(OTHER).alias("language"), F.when(F.col("fits"), probability).alias("probability"),
        (F.col("fits") & (F.col("letters") > 0) & (probability >= least)).alias("accepted"),
    )


def _by_language(names: tuple[str, ...]) -> list[Column]:
    return [F.count_if(F.col("best") == i).alias(f"n{i}") for i in range(len(names))]


def _counts(rows: DataFrame, key: str, names: tuple[str, ...]) -> DataFrame:
    """Texts per value of ``key`` and language of their letters."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(*_by_language(names))


def _smoothed(i: int, n: int, above: Column) -> Column:
    """Share of language ``i``, drawn towards the share one level above."""
    return (F.col(f"n{i}") + SMOOTHING * above) / (sum(F.col(f"n{j}") for j in range(n)) + SMOOTHING)


def _score(known):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(3).cast(pa.binary()).to_pylist()]
            for a, b in hashing.runs(texts):
                scores, letters, fits = known.value.scores(texts[a:b])
                offsets = np.arange(0, scores.size + 1, scores.shape[1], dtype=np.int32)
                columns = [*(batch.column(i).slice(a, b - a) for i in range(3)), pa.array(letters), pa.array(fits), pa.array(scores.argmax(axis=1).astype(np.int32)), pa.ListArray.from_arrays(offsets, scores.reshape(-1))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "host", "declared", "letters", "fits", "best", "scores"])

    return score
