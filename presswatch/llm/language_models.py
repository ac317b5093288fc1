"""Language of each text, by character models with Kneser-Ney smoothing.

Every language has an interpolated Kneser-Ney model of its letters, stored as
sorted arrays of packed character runs.  A text gets the language whose model
codes it in the fewest bits a character.  A text that even its best model codes
far worse than that language's own texts is rejected; how far is calibrated on
texts kept out of the models.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructField

from presswatch.llm.shared import remainder, small_batches, with_text_columns
from presswatch.llm.words import Texts, chunks, sums_by_text

ORDER = 4  # characters in a run: the last is predicted from those before it
SPACE = 32  # stands for any run of characters that aren't letters
UNSEEN = 1 / 4096  # probability of a letter that a language never showed

# The models learn from about so many distinct texts of each language, chosen by
# the hash of the text; one in CALIBRATION_SHARE of these only sets the rejection,
# unless the language has too few to spare any.
TEXTS_PER_LANGUAGE = 4000
CALIBRATION_SHARE = 5
ENOUGH_TEXTS = 50
USUAL = 0.95  # share of the calibration texts that sets the limit; wrongly labelled ones are among the rest
SLACK = 1.15  # times the worst cross-entropy of that share
SPREAD = 4.0  # nats more for a text of one character, less by the root of its length

UNKNOWN = "und"


def _letter_table() -> np.ndarray:
    table = np.full(1 << 16, SPACE, dtype=np.uint16)
    for code in range(1 << 16):
        if (char := chr(code)).isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


_letters: np.ndarray | None = None


def letters_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of each text with one SPACE for whatever parts them,
    and where each text begins among them.  Letters beyond the first 65,536
    characters share codes."""
    global _letters
    if _letters is None:
        _letters = _letter_table()
    data = np.concatenate([texts.data, np.zeros(3, np.uint8)])
    at = np.flatnonzero((texts.data & 0xC0) != 0x80)
    code = data[at].astype(np.uint32)
    wide = np.flatnonzero(code >= 0xC0)
    lead, i = code[wide], at[wide]
    b1, b2, b3 = ((data[i + k] & 0x3F).astype(np.uint32) for k in (1, 2, 3))
    two, three = (lead & 0x1F) << 6 | b1, (lead & 0x0F) << 12 | b1 << 6 | b2
    four = (lead & 0x07) << 18 | b1 << 12 | b2 << 6 | b3
    code[wide] = np.where(lead < 0xE0, two, np.where(lead < 0xF0, three, four))
    low = _letters[code & 0xFFFF]
    far = np.flatnonzero(code > 0xFFFF)
    if len(far):
        kinds, which = np.unique(code[far], return_inverse=True)
        alpha = np.array([k < 0x110000 and chr(k).isalpha() for k in kinds])
        low[far] = np.where(alpha[which], (code[far] & 0xFFFF) | 1, SPACE)
    parted = low == SPACE
    keep = ~parted
    keep[1:] |= ~parted[:-1]
    kept = np.concatenate([[0], np.cumsum(keep)])
    return low[keep], kept[np.searchsorted(at, texts.bounds)]


def runs_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each letter or SPACE packed with the ones before it (SPACE before the
    text), and where each text begins."""
    low, bounds = letters_of(texts)
    place = np.arange(len(low)) - np.repeat(bounds[:-1], np.diff(bounds))
    before = np.concatenate([np.full(ORDER, SPACE, np.uint16), low])
    runs = np.zeros(len(low), dtype=np.uint64)
    for back in range(ORDER - 1, -1, -1):
        char = before[ORDER - back : ORDER - back + len(low)]
        runs = runs << np.uint64(16) | np.where(place >= back, char, SPACE).astype(np.uint64)
    return runs, bounds


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModel:
    """For each order, longest first: sorted runs with their log probability, and
    sorted contexts with the log weight left to the next shorter order."""

    orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, runs: np.ndarray, n: np.ndarray) -> LanguageModel:
        by_order = [np.argsort(runs)]
        grams = [(runs[by_order[0]], n[by_order[0]].astype(np.float64))]
        for order in range(ORDER - 1, 0, -1):  # shorter runs count the letters seen before them
            shorter = grams[-1][0] & np.uint64((1 << 16 * order) - 1)
            keys, counts = np.unique(shorter, return_counts=True)
            grams.append((keys, counts.astype(np.float64)))
        orders: list = []
        for keys, counts in reversed(grams):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, at = np.unique(keys >> np.uint64(16), return_inverse=True)
            total = np.bincount(at, counts)
            left = discount * np.bincount(at) / total
            lower = np.full(len(keys), UNSEEN)
            if orders:
                order = len(orders)
                lower = np.exp(orders[-1][1][np.searchsorted(orders[-1][0], keys & np.uint64((1 << 16 * order) - 1))])
            p = (counts - discount) / total[at] + left[at] * lower
            orders.append((keys, np.log(p), contexts, np.log(left)))
        return cls(orders[::-1])

    def log_probability(self, runs: np.ndarray) -> np.ndarray:
        """Of the last character of each run, given those before it."""
        out, open_ = np.zeros(len(runs)), np.arange(len(runs))
        for k, (keys, log_p, contexts, left) in enumerate(self.orders):
            own = runs[open_] & np.uint64((1 << 16 * (ORDER - k)) - 1)
            at, found = _find(keys, own)
            out[open_[found]] += log_p[at[found]]
            open_, own = open_[~found], own[~found]
            at, found = _find(contexts, own >> np.uint64(16))
            out[open_[found]] += left[at[found]]
        out[open_] += np.log(UNSEEN)
        return out


def _sampled(docs: DataFrame) -> DataFrame:
    """``lang`` and ``text`` of about TEXTS_PER_LANGUAGE distinct texts of each
    language, with ``calibrates`` true for those kept out of the models."""
    sizes = docs.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).toArrow().to_pylist()
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], TEXTS_PER_LANGUAGE / max(r["n"], 1))]) if sizes else F.create_map(F.lit(""), F.lit(0.0))
    spares = F.col("lang").isin([r["lang"] for r in sizes if r["n"] >= ENOUGH_TEXTS])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    chosen = docs.where(draw < share[F.col("lang")] * (1 << 30)).select("lang", "text").dropDuplicates()
    return chosen.withColumn("calibrates", spares & (F.pmod(F.hash("text"), F.lit(CALIBRATION_SHARE)) == 0))


def run_counts(docs: DataFrame) -> DataFrame:
    """How often each language's texts show each run of characters."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            names, which = langs.dictionary, langs.indices.to_numpy()
            for lo, hi, texts in chunks(batch.column(1)):
                runs, bounds = runs_of(texts)
                of = np.repeat(which[lo:hi], np.diff(bounds))
                for k in np.unique(which[lo:hi]):
                    keys, n = np.unique(runs[of == k], return_counts=True)
                    lang = pa.array([names[int(k)].as_py()] * len(keys), pa.string())
                    yield pa.RecordBatch.from_arrays([lang, pa.array(keys.view(np.int64)), pa.array(n)], names=["lang", "run", "n"])

    return small_batches(docs).select("lang", "text").mapInArrow(run, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def _cross_entropies(models: list[LanguageModel], texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Nats a character of each text (rows) under each model, and its characters."""
    runs, bounds = runs_of(texts)
    distinct, at = np.unique(runs, return_inverse=True)
    sums = [sums_by_text(m.log_probability(distinct)[at], bounds) for m in models]
    n = np.diff(bounds)
    return -np.stack(sums, axis=1) / np.maximum(n, 1)[:, None], n


def fit_languages(docs: DataFrame) -> tuple[list[str], list[LanguageModel], np.ndarray]:
    """Languages of ``docs`` (``lang``, ``text``), their models, and the largest
    cross-entropy that each still accepts.  Languages with too few texts to set
    their own limit share that of all others' texts."""
    sample = _sampled(docs.where("lang IS NOT NULL AND text IS NOT NULL"))
    counts = run_counts(sample.where("NOT calibrates")).toArrow()
    lang = counts["lang"].to_numpy()
    names = sorted(set(lang))
    own = [lang == name for name in names]
    runs, n = counts["run"].to_numpy().view(np.uint64), counts["n"].to_numpy()
    models = [LanguageModel.fit(runs[x], n[x]) for x in own]
    limits = np.zeros(0)
    if names:
        shared = docs.sparkSession.sparkContext.broadcast(models)

        def compute(texts: Texts) -> list:
            found, chars = _cross_entropies(shared.value, texts)
            return [pa.array(list(found)), chars]

        fields = [StructField("found", ArrayType(DoubleType())), StructField("chars", LongType())]
        ascending = F.sort_array(F.collect_list("own"))  # a sample, however large the corpus is
        worst = (
            with_text_columns(sample.where("calibrates"), fields, compute, keep=["lang"])
            .where("chars >= 20")
            .select("lang", F.get("found", F.array_position(F.lit(names), F.col("lang")).cast("int") - 1).alias("own"))
            .where("own IS NOT NULL")
            .rollup("lang")
            .agg(F.get(ascending, F.floor((F.count("own") - 1) * USUAL).cast("int")).alias("worst"))
        )
        found = {row["lang"]: SLACK * row["worst"] for row in worst.collect() if row["worst"] is not None}  # None: all languages
        limits = np.array([found.get(name, found.get(None, np.inf)) for name in names])
    return names, models, limits


def identify_languages(docs: DataFrame, learn_from: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` (all columns if None) with each text's language.

    Learns from the rows of ``learn_from`` (``lang``, ``text``) where neither is
    NULL.  Adds ``lang_pred`` (a language learned, or ``und`` for a text that is
    NULL or has no letter, or if none was learned), ``score`` (how likely that
    language is against the others, 0 for ``und``), ``cross_entropy`` (nats a
    character) and ``rejected`` (``und``, or coded too badly to be in any language
    learned).  Columns of these names are replaced.  Of equally good languages the
    first by name wins; repeated rows get equal results.
    """
    names, models, limits = fit_languages(learn_from)
    shared = docs.sparkSession.sparkContext.broadcast((models, limits))
    labels = pa.array([*names, UNKNOWN], pa.string())

    def compute(texts: Texts) -> list:
        models_, limits_ = shared.value
        if not models_:
            n = len(texts)
            return [pa.array([UNKNOWN] * n), np.zeros(n), pa.nulls(n, pa.float64()), np.ones(n, dtype=bool)]
        found, chars = _cross_entropies(models_, texts)
        best = found.argmin(axis=1)
        least = found[np.arange(len(found)), best]
        odds = np.exp(np.maximum((least[:, None] - found) * chars[:, None], -700)).sum(axis=1)
        empty = chars == 0
        return [
            labels.take(pa.array(np.where(empty, len(names), best))),
            np.where(empty, 0.0, 1 / odds),
            pa.array(least, mask=empty),
            empty | (least > limits_[best] + SPREAD / np.sqrt(np.maximum(chars, 1))),
        ]

    fields = [
        StructField("lang_pred", StringType()),
        StructField("score", DoubleType()),
        StructField("cross_entropy", DoubleType()),
        StructField("rejected", BooleanType()),
    ]
    return with_text_columns(docs, fields, compute, text, keep)


def identify_languages_job(spark, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two in three of them by id."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out: Column = remainder(F.col("doc_id"), 3) == 1
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out).select("lang", "text"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")
