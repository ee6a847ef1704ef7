"""Removing lines that many documents share, with built-in functions only."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from waymark.llm.columns import (
    WHITE_SPACE,
    document_key,
    let,
    text_or_empty,
    with_columns_evaluated_once,
)
from waymark.llm.joins import with_salt


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Drop the lines whose key is found in at least ``min_documents`` documents.

    Lines end at ``\\n``. A line's key is the line without white space at its ends and with A-Z
    lower-cased; keys under ``min_length`` code points never count. With ``keep_first``, the
    document of smallest id that holds a key keeps all its lines with that key.

    Returns for each row ``doc_id``, the remaining ``text``, ``n_lines`` (before) and ``n_dropped``.
    No text is cut short, other columns are ignored, and an empty table gives no rows.
    A null or empty text is one empty line. Repeated rows count as one document and get equal
    results.

    Lines travel as 128-bit hashes, salted by document so that a common line spreads over all tasks.
    The same shuffle serves to count them and to drop them. Each text is shuffled at most once.
    """
    lines = split(text_or_empty(), "\n")
    hashes = transform(lines, lambda line: _key_hash(line, min_length))
    cell = ["hash", "salt"]
    occurrences = (
        with_columns_evaluated_once(
            docs.select("doc_id", "text"), document=document_key(), hashes=hashes
        )
        .select("document", posexplode("hashes").alias("position", "hash"))
        .filter(col("hash").isNotNull())
        .transform(with_salt, "document")
        .repartition(*cell)
    )
    # A document lies in one cell of a hash, so distinct counts of the cells add up.
    same_line = Window.partitionBy("hash")
    earliest = F.min(struct("document", "position"))
    repeated = (
        occurrences.groupBy(*cell)
        .agg(
            count_distinct("document").alias("n_documents"), earliest.alias("earliest")
        )
        .select(
            *cell,
            F.sum("n_documents").over(same_line).alias("n_documents"),
            F.min("earliest.document").over(same_line).alias("first"),
        )
        .filter(col("n_documents") >= min_documents)
    )
    dropped = occurrences.join(repeated, cell)
    if keep_first:
        dropped = dropped.filter(col("document") != col("first"))
    dropped = dropped.groupBy("document").agg(collect_set("position").alias("dropped"))

    texts = docs.select(document_key().alias("document"), "text").join(
        dropped, "document", "left"
    )
    gone = coalesce("dropped", array().cast("array<int>"))
    staying = array_except(sequence(lit(0), size("lines") - 1), gone)
    return with_columns_evaluated_once(texts, lines=lines).select(
        "document.doc_id",
        array_join(transform(staying, lambda i: col("lines")[i]), "\n").alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size(gone).cast("long").alias("n_dropped"),
    )


def _key_hash(line: Column, min_length: int) -> Column:
    def hashed(stripped: Column) -> Column:
        key = translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
        return when(length(stripped) >= min_length, unhex(md5(key)))

    return let(btrim(line, lit(WHITE_SPACE)), hashed)
