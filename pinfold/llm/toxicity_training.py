"""Train a toxicity lexicon and its context factors from labelled documents.

Spark finds the words and stems that occur mostly in toxic documents, then counts their mentions.
Expectation maximisation distributes responsibility for each toxic document across its mentions, so
a word that merely co-occurs with abusive terms, as in a widely copied text, gets zero strength. The
forms of a stem make up a *family* and pool their statistics, which also covers unseen forms.
"""

from collections.abc import Container, Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    left,
    length,
)

from pinfold.llm.frames import chunk_texts
from pinfold.llm.ragged import Ragged
from pinfold.llm.sampling import sample_labelled_documents
from pinfold.llm.toxicity import (
    CUE_FACTORS,
    ENDING_CHARS,
    MASKING_SYMBOLS,
    STEM_MARK,
    Term,
    ToxicityModel,
    assess_toxicity,
    compute_context_factors,
)
from pinfold.llm.words import Words
from pinfold.sources.storage import checkpoint

_MIN_STEM_CHARS, _MAX_TERM_CHARS = 3, 40
# A long document is weak evidence for any single word, so its total vote weight is capped.
_VOTES_PER_DOCUMENT = 200
_USAGE_COUNT_COLUMNS = ("toxic", "toxic_votes", "votes")
_ITERATIONS = 60
# Words and misspellings below this strength are treated as non-toxic.
_MIN_STRENGTH = 0.05
# Prior weight of the base model, as a pseudo-count of mentions per word and per cue.
_TERM_PRIOR, _CUE_PRIOR = 1.0, 50.0
# Prior weight of a family's pooled strength, as a pseudo-count of mentions per form.
_FAMILY_PRIOR = 4.0
# At this many mentions, the prior for a learned term's misspellings reaches half its full value.
_MIN_ESTABLISHED_MENTIONS = 10


@dataclass(frozen=True)
class LexiconSettings:
    """Limits and thresholds for training, which reads up to ``max_documents`` full labelled texts.

    A word is a candidate if it occurs in at least ``min_documents`` toxic documents that account
    for at least ``min_precision`` of its votes. A stem also needs ``min_forms`` forms in toxic
    documents. The top ``max_terms`` words and stems are fitted to at most ``max_mentions`` rows of
    mention counts. The texts themselves are never collected to the driver.
    """

    max_documents: int = 30_000
    min_documents: int = 2
    min_precision: float = 0.6
    min_forms: int = 3
    max_terms: int = 2000
    max_mentions: int = 300_000


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    settings: LexiconSettings = LexiconSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Extend and fine-tune ``base_model`` on a bounded sample of the labelled documents.

    Null ids and labels are ignored, and the sample is deduplicated by text and label. Returns
    ``base_model`` unchanged unless the sample has both toxic and non-toxic documents.
    """
    labelled = sample_labelled_documents(
        documents, labels, label_column, settings.max_documents, id_column, text_column
    )
    sample = checkpoint(labelled.distinct())
    total_count, toxic_count = sample.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if toxic_count in (0, total_count):
        return base_model
    search_model = ToxicityModel(
        {**base_model.lexicon, **_find_candidate_terms(sample, settings)}
    )
    mentions = _count_mentions(sample, search_model, settings)
    return _fit(
        mentions, set(search_model.lexicon), total_count, toxic_count, base_model
    )


def _find_candidate_terms(
    sample: DataFrame, settings: LexiconSettings
) -> dict[str, Term]:
    sums = [F.sum(name).alias(name) for name in _USAGE_COUNT_COLUMNS]
    words = checkpoint(
        sample.mapInArrow(
            _count_words, "word string, toxic long, toxic_votes double, votes double"
        )
        .where(length("word") <= _MAX_TERM_CHARS)
        .groupBy("word")
        .agg(*sums)
    )
    prefixes = array(*[left("word", length("word") - chars) for chars in ENDING_CHARS])
    stems = (
        words.withColumn("word", explode(prefixes))
        .where(length("word") >= _MIN_STEM_CHARS)
        .groupBy("word")
        .agg(*sums, count_if(col("toxic") > 0).alias("forms"))
        .where(col("forms") >= settings.min_forms)
    )
    stem_terms = [
        stem + STEM_MARK
        for stem in _drop_overlapping_stems(
            _select_discriminative_words(stems, settings)
        )
    ]
    return dict.fromkeys(
        _select_discriminative_words(words, settings), Term()
    ) | dict.fromkeys(stem_terms, Term(1.0, 0.0))


def _select_discriminative_words(
    word_counts: DataFrame, settings: LexiconSettings
) -> list[str]:
    """Return words that occur mostly in toxic documents, by descending score and then length."""
    precision = col("toxic_votes") / col("votes")
    ranked_words = (
        word_counts.where(col("toxic") >= settings.min_documents)
        .where(precision >= settings.min_precision)
        .orderBy((col("toxic_votes") * precision).desc(), length("word").desc(), "word")
    )
    return [row.word for row in ranked_words.take(settings.max_terms)]


def _drop_overlapping_stems(stems: list[str]) -> Iterator[str]:
    """Yield each stem that is neither a prefix nor an extension of a previously selected stem."""
    selected, selected_prefixes = set(), set()
    for stem in stems:
        prefixes = {stem[:end] for end in range(1, len(stem))}
        if stem not in selected_prefixes and selected.isdisjoint(prefixes):
            selected.add(stem)
            selected_prefixes |= prefixes
            yield stem


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic document count, toxic votes and total votes for each chunk."""
    for batch in batches:
        for rows in chunk_texts(batch["text"]):
            words = Words.alphanumeric(batch["text"][rows], MASKING_SYMBOLS)
            encoded = words.spellings(slice(None)).cast(pa.string()).dictionary_encode()
            word_ids = Ragged(encoded.indices.to_numpy(), words.offsets).distinct()
            is_toxic = word_ids.spread(batch["label"][rows].to_numpy() == 1)
            votes = word_ids.spread(
                _VOTES_PER_DOCUMENT / word_ids.lengths.clip(_VOTES_PER_DOCUMENT)
            )
            sum_by_word = partial(
                np.bincount, word_ids.values, minlength=len(encoded.dictionary)
            )
            sums = [
                sum_by_word(weights).astype(float)
                for weights in (votes * is_toxic, votes)
            ]
            columns = [
                encoded.dictionary,
                sum_by_word(is_toxic).astype(np.int64),
                *sums,
            ]
            yield pa.record_batch(columns, ["word", *_USAGE_COUNT_COLUMNS])


def _count_mentions(
    sample: DataFrame, model: ToxicityModel, settings: LexiconSettings
) -> pd.DataFrame:
    key = ["draw", "label", "term", "spelling", "cues"]
    mentions = sample.select(
        "draw", "label", inline(assess_toxicity("text", model)["mentions"])
    )
    mention_counts = mentions.groupBy(*key).agg(count("*").alias("times"))
    return (
        mention_counts.orderBy(*key).limit(settings.max_mentions).toArrow().to_pandas()
    )


@dataclass(frozen=True)
class _Vocabulary:
    """The words being fitted, with their family ids and prior strengths.

    ``was_sought`` flags the words whose misspellings were counted. All others require an exact
    match, since there is no data on the ordinary words with similar spellings.
    """

    words: pd.Index
    families: np.ndarray
    priors: np.ndarray
    misspelled_priors: np.ndarray
    was_sought: np.ndarray

    @classmethod
    def of(
        cls, spellings: set[str], terms: set[str], base_model: ToxicityModel
    ) -> "_Vocabulary":
        words = pd.Index(
            sorted({*spellings, *terms, *base_model.lexicon}), dtype=object
        )
        families, _ = pd.factorize(
            words.map(lambda word: _get_word_family(word, terms))
        )
        priors = [
            astuple(base_model.lexicon.get(word, Term(0.0, 0.0))) for word in words
        ]
        was_sought = words.isin(
            [term for term in terms if not term.endswith(STEM_MARK)]
        )
        return cls(words, families, *np.reshape(priors, (-1, 2)).T, was_sought)

    def strengths(
        self,
        expected_counts: np.ndarray,
        exposure: np.ndarray,
        responsibility: np.ndarray,
    ) -> np.ndarray:
        """Estimate the strengths. Each array has a row per word and two columns: exact, misspelled.

        A new family is penalised more, the lower its ``responsibility`` for toxic documents.
        """
        penalty = np.where(
            self.priors > 0, 0, 1 / (self._family_sums(responsibility[:, 0]) + 1e-3)
        )
        observed = exposure[:, 0]
        share = np.divide(
            observed,
            self._family_sums(observed),
            out=np.ones(len(observed)),
            where=observed > 0,
        )
        hits = expected_counts[:, 0] + _TERM_PRIOR * self.priors
        trials = observed + (_TERM_PRIOR + penalty) * share
        pooled = self._family_sums(hits) / self._family_sums(trials)
        exact = (hits + _FAMILY_PRIOR * pooled) / (trials + _FAMILY_PRIOR)

        confidence = self.was_sought * observed / (observed + _MIN_ESTABLISHED_MENTIONS)
        prior_scale = np.maximum(
            self.misspelled_priors, confidence * Term().misspelled_strength
        )
        prior_mean = np.minimum(exact, 1) * prior_scale
        misspelled = (expected_counts[:, 1] + _TERM_PRIOR * prior_mean) / (
            exposure[:, 1] + _TERM_PRIOR + penalty
        )
        return np.column_stack([exact, misspelled])

    def _family_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.families, values)[self.families]


def _get_word_family(word: str, terms: Container[str]) -> str:
    stems = (word[:-chars] + STEM_MARK for chars in ENDING_CHARS)
    return next((stem for stem in stems if stem in terms), word)


def _fit(
    mentions: pd.DataFrame,
    search_terms: set[str],
    total_count: int,
    toxic_count: int,
    base_model: ToxicityModel,
) -> ToxicityModel:
    """Fit one strength per word found in multiple documents, and one per term for all other words.

    Misspellings and forms that occur in only one document serve as a proxy for unseen ones.
    """
    terms = mentions["term"]
    spellings = mentions["spelling"]
    is_rare = mentions.groupby("spelling")["draw"].transform("nunique") == 1
    lexicon_keys = spellings.where(~is_rare, terms)
    is_misspelled = (lexicon_keys != spellings) & ~terms.str.endswith(STEM_MARK)
    vocabulary = _Vocabulary.of(set(lexicon_keys), search_terms, base_model)
    words = vocabulary.words
    variant_ids = 2 * words.get_indexer(lexicon_keys) + is_misspelled.to_numpy(bool)
    prior_factors = np.array([base_model.cue_factors[cue] for cue in CUE_FACTORS])

    def sum_by_variant(weights: np.ndarray) -> np.ndarray:
        return np.bincount(variant_ids, weights, 2 * len(words)).reshape(-1, 2)

    doc_ids = mentions.groupby(["draw", "label"]).ngroup().to_numpy()
    cues, counts, labels = (
        mentions[name].to_numpy() for name in ("cues", "times", "label")
    )
    is_toxic = np.bincount(doc_ids, labels) > 0
    has_cue = cues[:, None] >> np.arange(len(CUE_FACTORS)) & 1
    strengths, factors, background = (
        np.ones((len(words), 2)),
        prior_factors,
        base_model.background,
    )
    for _ in range(_ITERATIONS):
        exposure = counts * compute_context_factors(cues, factors)
        evidence = exposure * strengths.ravel()[variant_ids]
        doc_evidence = background + np.bincount(doc_ids, evidence)
        doc_weights = is_toxic / -np.expm1(-doc_evidence)
        expected_counts = evidence * doc_weights[doc_ids]
        responsibility = evidence * (is_toxic / doc_evidence)[doc_ids]
        strengths = vocabulary.strengths(
            sum_by_variant(expected_counts),
            sum_by_variant(exposure),
            sum_by_variant(responsibility),
        )
        factors = (expected_counts @ has_cue + _CUE_PRIOR * prior_factors) / (
            evidence @ has_cue / factors + _CUE_PRIOR
        )
        total_weight = doc_weights.sum() + (toxic_count - is_toxic.sum()) / -np.expm1(
            -background
        )
        background = (background * total_weight + base_model.background) / (
            total_count + 1
        )

    strengths[strengths < _MIN_STRENGTH] = 0
    lexicon = {word: Term(*map(float, pair)) for word, pair in zip(words, strengths)}
    return ToxicityModel(
        lexicon, dict(zip(CUE_FACTORS, factors.tolist())), float(background)
    )
