"""Language identification by compression.

A sample of known texts of each language becomes a raw-content dictionary. A
text is compressed with each dictionary; the language whose dictionary saves
most is the answer. Texts are compressed in short blocks, so that the
dictionary counts throughout a long text and not just at its beginning. Case is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cellnet.llm.documents import held_out, read_table, whole_text

UNDETERMINED = "und"
#: Sample texts per language, and characters taken from each: what a dictionary may hold.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 64, 3000
BLOCK_BYTES = 4096
#: Levels below this one miss the short matches that tell languages apart.
LEVEL = 6
LETTER = regex.compile(r"\p{L}")


def language_samples(labelled: DataFrame, id_column: str = "doc_id") -> dict[str, str]:
    """Sample text per language from rows with ``lang`` and ``text``.

    Each language gets at most SAMPLE_TEXTS texts, spread over its rows by a
    hash, and at most SAMPLE_CHARACTERS characters of each, so the result is
    bounded however many rows there are. Rows without language are ignored.
    """
    order = F.xxhash64(F.col(id_column).cast("string"))
    chosen = (
        labelled.where(F.col("lang").isNotNull())
        .groupBy("lang", F.pmod(order, F.lit(SAMPLE_TEXTS)).alias("slot"))
        .agg(F.min_by(id_column, order).alias(id_column))
    )
    texts = (
        labelled.join(F.broadcast(chosen.select(id_column).distinct()), id_column)
        .where(F.col("lang").isNotNull())
        .groupBy("lang", id_column)
        .agg(F.max(F.substring(whole_text(), 1, SAMPLE_CHARACTERS)).alias("text"))
    )
    samples: dict[str, list[str]] = {}
    for row in texts.orderBy("lang", id_column).toLocalIterator():
        samples.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(parts) for lang, parts in samples.items()}


def language(text: Column, samples: dict[str, str], narrow_margin: float = 0.0) -> Column:
    """Language of ``text``: a struct of lang_pred, score and narrow.

    ``score`` is the saving of the best dictionary over the second best, as a
    share of the latter's size (1 if only one language is known). Texts that
    are null, have no letter, or whose score is below ``narrow_margin`` are
    "und"; ``narrow`` marks the last case. Ties go to the first language by
    name.
    """
    names = sorted(samples)
    contents = [samples[name].lower().encode("utf-8", "replace") for name in names]

    @pandas_udf("lang_pred string, score double, narrow boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = []
        for content in contents:
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(level=LEVEL)
            compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, **FRAME))

        def identify_one(text: str | None) -> tuple[str, float, bool]:
            if not text or not names or not LETTER.search(text):
                return UNDETERMINED, 0.0, False
            data = text.lower().encode("utf-8", "replace")
            blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            sizes = [sum(len(c.compress(block)) for block in blocks) for c in compressors]
            best = min(range(len(sizes)), key=sizes.__getitem__)
            others = sizes[:best] + sizes[best + 1 :]
            score = 1 - sizes[best] / min(others) if others else 1.0
            narrow = score < narrow_margin
            return UNDETERMINED if narrow else names[best], score, narrow

        for texts in batches:
            yield pd.DataFrame(
                [identify_one(t) for t in texts], columns=["lang_pred", "score", "narrow"]
            )

    return identify(text)


#: Frames carry nothing but the compressed text.
FRAME = {"write_checksum": False, "write_content_size": False, "write_dict_id": False}


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document from samples of the known ones."""
    documents = read_table(spark, tables_dir, "documents")
    samples = language_samples(documents.where(~held_out()))
    return documents.select(
        "doc_id", held_out().alias("held_out"), language(F.col("text"), samples).alias("found")
    ).select("doc_id", "held_out", "found.*")
