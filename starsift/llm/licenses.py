"""License detection with an exact set-similarity join, using only built-in DataFrame functions.

A block of text matches a template if it contains a given fraction of the template's distinct words.
As in PPJoin (Xiao et al., 2008), words are sorted by ascending corpus frequency. Two sets with
enough overlap must then share a word in their prefixes, so only the prefixes are joined. Length and
positional filters prune more pairs before the remaining candidates are verified exactly.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import array_literal, evaluate_once
from starsift.llm.frames import text_or_empty
from starsift.llm.license_templates import NOTICES, PHRASES
from starsift.sources.scratch import materialize
from starsift.sources.tables import (
    broadcast_if_small,
    collect_bounded,
    create_local_dataframe,
)

# A blank line or a line break after a sentence; a wrapped sentence stays in one block.
BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*+\n)"

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = ascii_uppercase + _SEPARATORS, ascii_lowercase + " " * len(
    _SEPARATORS
)


def default_templates(spark: SparkSession) -> DataFrame:
    return create_local_dataframe(spark, NOTICES, "label string, text string")


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.9,
    max_template_words: int = 100_000,
) -> DataFrame:
    """Label each document with the license phrases it mentions and the templates its blocks match.

    Takes ``(doc_id, text)`` and ``(label, text)``; other columns are ignored. Words are runs of
    letters, digits and non-ASCII characters, with A to Z lower-cased. Returns per row ``doc_id``,
    ``n_words``, ``mentions`` (each zero-based ``word`` index at which a phrase starts, with its
    ``label``) and ``matches`` (``block`` index, ``label`` and ``containment`` of every template
    that meets the threshold), both sorted. A template vocabulary larger than
    ``max_template_words`` is rejected, because it is embedded in the query plan.

    Null text is treated as empty. Rows with null or duplicate ids remain separate rows. Templates
    without a label or words never match, and duplicate templates count once. Empty input produces
    empty output.
    """
    word_sets = templates.filter(F.col("label").isNotNull()).select(
        "label", F.array_distinct(_words(text_or_empty())).alias("words")
    )
    template_words = word_sets.select(F.explode("words").alias("word")).distinct()
    vocabulary = collect_bounded(
        template_words, max_template_words, "words in the templates"
    )
    vocabulary = vocabulary["word"].to_pylist()
    required_overlap = F.ceil(F.size("words") * threshold - 1e-9).cast("int")
    word_sets = (
        word_sets.withColumn("need", required_overlap).filter("need > 0").distinct()
    )
    min_overlap = word_sets.agg(F.min("need")).first()[0] or 1

    scanned = materialize(_scan_documents(docs, phrases, vocabulary))
    blocks = scanned.select("row", F.posexplode("blocks").alias("block", "words"))
    ranks = _rank_words_by_frequency(blocks, vocabulary)
    candidate_blocks = blocks.filter(F.size("words") >= min_overlap)
    matches = containment_join(
        candidate_blocks.select("row", "block", evaluate_once(ranks).alias("tokens")),
        materialize(word_sets.select("label", "need", ranks.alias("template"))),
        min_overlap,
    )
    match = F.struct("block", "label", "containment")
    matches_by_row = matches.groupBy("row").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    return scanned.join(matches_by_row, "row", "left").select(
        "doc_id",
        "n_words",
        "mentions",
        F.coalesce("matches", F.array()).alias("matches"),
    )


def containment_join(
    blocks: DataFrame, templates: DataFrame, min_overlap: int
) -> DataFrame:
    """Return the pairs in which ``tokens`` contains at least ``need`` elements of ``template``.

    Both arrays must be sorted ascending, and ``templates`` must be materialized. Each pair is
    returned once, with its ``containment``.
    """
    n_tokens = F.size("tokens")
    n_template = F.size("template")
    required_overlap = F.col("need")
    probe_prefix = F.slice("tokens", 1, n_tokens - min_overlap + 1)
    index_prefix = F.slice("template", 1, n_template - required_overlap + 1)
    candidates = blocks.select(
        "*", F.posexplode(probe_prefix).alias("at", "token")
    ).join(
        broadcast_if_small(templates).select(
            "*", F.posexplode(index_prefix).alias("index_at", "token")
        ),
        "token",
    )
    length_filter = n_tokens >= required_overlap
    positional_filter = (
        F.least(n_tokens - F.col("at"), n_template - F.col("index_at"))
        >= required_overlap
    )
    shared_tokens = evaluate_once(F.array_intersect("template", "tokens"))
    return (
        candidates.filter(length_filter & positional_filter)
        .withColumn("shared", shared_tokens)
        # Keep each pair only at its first shared token to deduplicate without a shuffle.
        .filter(
            (F.size("shared") >= required_overlap)
            & (F.col("shared")[0] == F.col("token"))
        )
        .select(
            *blocks.columns,
            "label",
            (F.size("shared") / n_template).alias("containment"),
        )
    )


def _words(text: Column) -> Column:
    """Tokenize by normalizing and splitting on spaces, five times as fast as regex extraction."""
    return F.array_remove(F.split(F.translate(text, *_NORMALIZATION_TABLE), " "), "")


def _scan_documents(
    docs: DataFrame, phrases: Mapping[str, str], vocabulary: list[str]
) -> DataFrame:
    """Extract word counts, phrase mentions and tokenized blocks in a single pass over the text.

    Blocks keep only words in the template vocabulary, as no others can contribute to an overlap.
    """
    blocks = F.transform(F.split(text_or_empty(), BLOCK_END_PATTERN), _words)
    tokenized = docs.select("doc_id", evaluate_once(blocks).alias("blocks"))
    mentions = [
        _find_phrase_matches(F.col("words"), phrase, label)
        for phrase, label in phrases.items()
    ]
    empty_array = F.array().cast("array<struct<word int, label string>>")

    def filter_to_vocabulary(block: Column) -> Column:
        return F.array_distinct(F.filter(block, lambda word: word.isin(vocabulary)))

    return tokenized.withColumn("words", evaluate_once(F.flatten("blocks"))).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.sort_array(
            F.concat(empty_array, *(F.coalesce(m, empty_array) for m in mentions))
        ).alias("mentions"),
        F.transform("blocks", filter_to_vocabulary).alias("blocks"),
    )


def _find_phrase_matches(words: Column, phrase: str, label: str) -> Column:
    """Return the start index and label of each phrase match, or null if a phrase word is absent."""
    phrase_words = [
        word
        for word in phrase.translate(str.maketrans(*_NORMALIZATION_TABLE)).split(" ")
        if word
    ]
    has_all_words = F.forall(
        F.lit(phrase_words), lambda word: F.array_contains(words, word)
    )
    starts = F.filter(
        F.sequence(F.lit(0), F.size(words) - 1),
        lambda pos: F.array(*(F.get(words, pos + i) for i in range(len(phrase_words))))
        == F.lit(phrase_words),
    )
    mentions = F.transform(
        starts, lambda pos: F.struct(pos.alias("word"), F.lit(label).alias("label"))
    )
    return F.when(has_all_words, mentions)


def _rank_words_by_frequency(blocks: DataFrame, vocabulary: list[str]) -> Column:
    """Encode ``words`` as ascending integer ranks, rarest first by block frequency in the corpus."""
    counts = dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    # Put the most frequent words first so that most linear searches of the array end early.
    words_by_frequency = sorted(
        vocabulary, key=lambda word: (-counts.get(word, 0), word)
    )
    vocabulary_array = array_literal(words_by_frequency, "string")
    return F.sort_array(
        F.transform("words", lambda word: -F.array_position(vocabulary_array, word))
    )
