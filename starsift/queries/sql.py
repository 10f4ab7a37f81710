"""DuckDB SQL fragments shared by the ``*_SQL`` queries."""

USABLE_REVIEWS = (
    "(SELECT * FROM reviews WHERE star_rating IS NOT NULL AND review_body IS NOT NULL)"
)
LABEL = "CAST(star_rating >= 4 AS DOUBLE)"
WORD_COUNT = "len(string_split(review_body, ' '))"
ASCII_BODY = r"regexp_replace(review_body, '[^\x00-\x7F]', '', 'g')"
TOKENS = f"regexp_extract_all(lower({ASCII_BODY}), '[a-z0-9_]+')"
REVIEW_DAY = """CASE
    WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND review_date >= '0001'
    THEN try_cast(review_date AS DATE) END"""
CLEAN_TEXT = r"""
    regexp_replace(nullif(review_headline, ''), '[^\x00-\x7F]', '', 'g') AS clean_review_headline,
    regexp_replace(nullif(review_body, ''), '[^\x00-\x7F]', '', 'g') AS clean_review_body"""
CATEGORY_VALUES = """LATERAL (VALUES
    (0, 'product_category', product_category),
    (1, 'vine', vine),
    (2, 'verified_purchase', verified_purchase)) AS category(block, column_name, value)"""


def sampling_hash_sql(salt: str) -> str:
    """Build SQL that hashes the salt and ``review_id`` to a deterministic value in [0, 1)."""
    return f"CAST('0x' || left(md5('42:{salt}:' || review_id), 8) AS BIGINT) / 4294967296.0::DOUBLE"


def token_buckets_sql(tokens_table: str) -> str:
    """Build SQL mapping ASCII tokens to ``(token, bucket)`` with MurmurHash3 (x86_32, seed 42)."""

    def mul32(value: str, factor: int) -> str:
        return f"(({value}) * {factor}::UBIGINT % {2**32}::UBIGINT)"

    def rotl32(value: str, bits: int) -> str:
        return f"({mul32(value, 2**bits)} | (({value}) >> {32 - bits}))"

    def xorshift(value: str, bits: int) -> str:
        return f"xor({value}, {value} >> {bits})"

    block = " + ".join(
        f"ascii(token[4 * i + {n + 1}])::UBIGINT * {256**n}" for n in range(4)
    )
    mixed_block = mul32(rotl32(mul32("w", 0xCC9E2D51), 15), 0x1B873593)
    mixed_hash = mul32(f"{rotl32('xor(h, w)', 13)} * 5 + {0xE6546B64}::UBIGINT", 1)
    return f"""(
        WITH words AS MATERIALIZED (
            SELECT token, list_transform(
                list_transform(range(length(token) // 4 + 1), lambda i: {block}),
                lambda w: {mixed_block}) AS words
            FROM (SELECT DISTINCT token FROM {tokens_table})),
        body AS MATERIALIZED (
            SELECT token, xor(xor(
                list_reduce(list_prepend(42::UBIGINT, words[:-2]), lambda h, w: {mixed_hash}),
                words[-1]), length(token)::UBIGINT) AS h
            FROM words),
        once AS (SELECT token, {mul32(xorshift("h", 16), 0x85EBCA6B)} AS h FROM body),
        twice AS (SELECT token, {mul32(xorshift("h", 13), 0xC2B2AE35)} AS h FROM once)
        SELECT token, CAST({xorshift("h", 16)} % 8192 AS INT) AS bucket FROM twice)"""


def hashed_terms_ctes(name: str, source: str) -> str:
    """Build CTEs: ``<name>`` adds a ``row_id`` and ``<name>_terms`` counts its terms per bucket."""
    return f"""
        {name} AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {source}),
        {name}_tokens AS MATERIALIZED (SELECT row_id, unnest({TOKENS}) AS token FROM {name}),
        {name}_buckets AS MATERIALIZED {token_buckets_sql(f"{name}_tokens")},
        {name}_terms AS (
            SELECT row_id, bucket, CAST(count(*) AS INT) AS term_count
            FROM {name}_tokens JOIN {name}_buckets USING (token) GROUP BY ALL)"""


def saved_model_scores_sql(source: str) -> str:
    """Build SQL that adds margin, probability and prediction columns using ``saved_model``."""

    def weight_sql(feature: str) -> str:
        return (
            f"coalesce((SELECT weight FROM saved_model WHERE feature = '{feature}'), 0)"
        )

    return f"""(
        WITH {hashed_terms_ctes("input", source)},
        terms AS (
            SELECT row_id, term_count * weight * idf AS term
            FROM input_terms JOIN saved_model ON feature = 'bucket_' || bucket
            UNION ALL
            SELECT row_id, coalesce(listed.weight, other.weight)
            FROM (SELECT row_id, column_name, value FROM input, {CATEGORY_VALUES})
            LEFT JOIN saved_model listed ON listed.feature = column_name || '=' || value
            LEFT JOIN saved_model other ON other.feature = column_name || ':unknown'
            UNION ALL
            SELECT row_id, {weight_sql("intercept")}
                + {weight_sql("total_votes")} * coalesce(total_votes, 0)
                + {weight_sql("review_body_wordcount")} * {WORD_COUNT}
            FROM input)
        SELECT *, 1 / (1 + exp(least(-margin, 709))) AS probability,
            CAST(margin > 0 AS DOUBLE) AS prediction
        FROM input
        JOIN (SELECT row_id, sum(term) AS margin FROM terms GROUP BY ALL) USING (row_id))"""


def correlation_matrix_sql(source: str, group_by: str = "") -> str:
    """Build SQL for the correlation matrix of rating, votes and word count over complete rows."""
    columns = ("star_rating", "helpful_votes", "total_votes", "review_body_wordcount")
    pairwise_sql = " UNION ALL ".join(
        f"""SELECT {group_by and f"{group_by},"} '{a}' AS col_a, '{b}' AS col_b, count(*) AS n_rows,
            CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS corr
            FROM complete {group_by and f"GROUP BY {group_by}"}"""
        for a in columns
        for b in columns
    )
    return f"""
        WITH complete AS (
            SELECT *, {WORD_COUNT} AS review_body_wordcount FROM {source}
            WHERE helpful_votes IS NOT NULL AND total_votes IS NOT NULL)
        {pairwise_sql}"""
