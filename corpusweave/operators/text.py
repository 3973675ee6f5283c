"""Text operators: tokens, per-document term counts and word shingles.

A *document* is one valid line, identified by ``(file, line_no)``; its
``doc_id`` is carried along but never used as a key, because two lines may
share an id and must still be scored separately.

The per-line operators work inside the row of a line, so they add no shuffle
and need the memory of one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusweave.functions.text import shingle_array
from corpusweave.functions.text import tokens as tokens_expr
from corpusweave.functions.text import with_value

DOC_KEY = ["file", "line_no", "doc_id"]


def tokenize(docs: DataFrame, text_col: str = "text", keys: list[str] | None = None) -> DataFrame:
    """One row per token position: ``*keys, pos, term``. NULL text has no tokens."""
    keys = DOC_KEY if keys is None else keys
    return docs.select(*keys, F.posexplode(tokens_expr(text_col)).alias("pos", "term")).withColumn(
        "pos", F.col("pos").cast("bigint")
    )


def with_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the token array as its own column ``words``.

    Shingle expressions must reference this column rather than the tokenizer
    expression, so the text is split once per line and not once per shingle.
    """
    return with_value(docs, "words", tokens_expr(text_col))


def distinct_terms(docs: DataFrame, text_col: str = "text", keys: list[str] | None = None) -> DataFrame:
    """Each distinct term once per document: ``*keys, term``.

    Terms are deduplicated inside the row with ``array_distinct`` before the
    explode, so no shuffle is needed.
    """
    keys = DOC_KEY if keys is None else keys
    return docs.select(*keys, F.explode(F.array_distinct(tokens_expr(text_col))).alias("term"))


def counted_terms(docs: DataFrame, text_col: str = "text", keys: list[str] | None = None) -> DataFrame:
    """``*keys, terms``: each document's distinct terms with their occurrences,
    as an array of ``term, n``; NULL for a document without tokens.

    A line is counted inside its row: in its sorted tokens each term is one run,
    so nothing is gathered across rows and a task needs the memory of one line.
    Rows that share any other key than the line's are one document; their texts
    are brought together first."""
    keys = DOC_KEY if keys is None else keys
    words, ends = F.col("_words"), F.col("_ends")
    tokens = tokens_expr(text_col)
    if keys != DOC_KEY:
        docs = docs.groupBy(*keys).agg(F.collect_list(text_col).alias("_texts"))
        tokens = F.flatten(F.transform("_texts", tokens_expr))
    placed = docs.select(*keys, F.sort_array(tokens).alias("_words"))
    # Both arrays are named twice where they are used, which keeps Spark from
    # working them out again for every token.
    last = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: ~F.get(words, i - 1).eqNullSafe(F.get(words, i)))
    runs = placed.select(*keys, "_words", F.when(F.size(words) > 0, last).alias("_ends"))
    n = lambda end, i: (end - F.coalesce(F.get(ends, i - 1), F.lit(0))).cast("bigint")
    term = lambda end, i: F.struct(F.get(words, end - 1).alias("term"), n(end, i).alias("n"))
    return runs.select(*keys, F.transform(ends, term).alias("terms"))


def term_counts(docs: DataFrame, text_col: str = "text", keys: list[str] | None = None) -> DataFrame:
    """Occurrences of each term in each document: ``*keys, term, n``."""
    keys = DOC_KEY if keys is None else keys
    return _unfolded(counted_terms(docs, text_col, keys), keys)


def max_term_count(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Attaches the document's largest term count: ``*keys, term, n, max_n``.

    ``counts`` is what :func:`counted_terms` returns, whose rows hold all counts
    of a document, or what :func:`term_counts` does, which has to be sorted."""
    keys = DOC_KEY if keys is None else keys
    if "terms" in counts.columns:
        # In a step of its own: beside the unfolding it would run once per term.
        return _unfolded(counts.select(*keys, "terms", F.array_max("terms.n").alias("max_n")), keys, "max_n")
    return counts.withColumn("max_n", F.max("n").over(Window.partitionBy(*keys)))


def _unfolded(counted: DataFrame, keys: list[str], *added: str) -> DataFrame:
    """One row per term of documents that have one."""
    each = counted.select(*keys, *added, F.explode_outer("terms").alias("_t")).where(F.col("_t").isNotNull())
    return each.select(*keys, "_t.term", "_t.n", *added)


def word_shingles(docs: DataFrame, k: int = 4, keys: list[str] | None = None) -> DataFrame:
    """The set of word k-shingles of each document: ``*keys, shingle``.

    ``explode_outer`` plus a NULL filter keeps Spark from inferring a
    ``size(...) > 0`` filter on the shingle expression, which it would push
    below the projection with the tokenizer inlined into the lambda, making
    shingling quadratic in the line length.
    """
    keys = DOC_KEY if keys is None else keys
    words = with_tokens(docs).select(*keys, "words")
    return words.select(*keys, F.explode_outer(F.array_distinct(shingle_array("words", k))).alias("shingle")).where(
        F.col("shingle").isNotNull()
    )


def shingle_sets(docs: DataFrame, k: int = 4, keys: list[str] | None = None) -> DataFrame:
    """One row per document with at least one shingle: ``*keys, shingles``
    (the distinct shingles as an array)."""
    keys = DOC_KEY if keys is None else keys
    words = with_tokens(docs).select(*keys, "words").where(F.size("words") >= k)
    return words.select(*keys, F.array_distinct(shingle_array("words", k)).alias("shingles"))


def shingle_counts(docs: DataFrame, k: int = 4, keys: list[str] | None = None) -> DataFrame:
    """Per document: ``n_words``, ``max_shingles = max(n_words - k + 1, 0)`` and
    ``n_shingles``, the number of distinct shingles."""
    keys = DOC_KEY if keys is None else keys
    words = with_tokens(docs).select(*keys, F.coalesce("words", F.array().cast("array<string>")).alias("words"))
    return words.select(
        *keys,
        F.size("words").cast("bigint").alias("n_words"),
        F.greatest(F.size("words") - (k - 1), F.lit(0)).cast("bigint").alias("max_shingles"),
        F.size(F.array_distinct(shingle_array("words", k))).cast("bigint").alias("n_shingles"),
    )


def first_shingles(docs: DataFrame, k: int = 4, n: int = 10, keys: list[str] | None = None) -> DataFrame:
    """The first ``n`` shingles of each document in text order, repeats kept:
    ``*keys, pos, shingle``. Only the first ``n + k - 1`` words are joined."""
    keys = DOC_KEY if keys is None else keys
    words = with_tokens(docs).select(*keys, F.slice("words", 1, n + k - 1).alias("words"))
    return (
        words.select(*keys, F.posexplode_outer(shingle_array("words", k)).alias("pos", "shingle"))
        .where(F.col("shingle").isNotNull())
        .withColumn("pos", F.col("pos").cast("bigint"))
    )
