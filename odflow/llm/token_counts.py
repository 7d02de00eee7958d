"""Token counting in a single pass over the corpus, without a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from odflow.llm.arrays import row_sums
from odflow.llm.documents import select_id_and_text
from odflow.llm.texts import map_chunks
from odflow.llm.vocabulary import WordVocabulary

# Bytes of text per batch. Each distinct word is encoded only once per batch.
BATCH_BYTES = 16 << 20


def count_tokens(docs: DataFrame, vocabulary: WordVocabulary) -> DataFrame:
    """Return `doc_id`, UTF-8 `n_bytes` and `n_tokens` for each row, without adding BOS/EOS tokens.

    Each batch's pre-tokens are stored in one ragged array, and BPE merges are applied to all of them
    in rank order (see `merging`). A text's token count is the number of symbols left after merging.

    Null, empty and blank texts have zero tokens, and a special token in the text counts as one.
    Rows are counted independently, regardless of id. Empty input returns no rows.
    """

    def count_batch(batch: pa.RecordBatch) -> list:
        words = pc.ascii_split_whitespace(batch["text"])
        encoded_words = words.flatten().dictionary_encode()
        tokens_per_unique_word = vocabulary.encode(
            encoded_words.dictionary
        ).value_lengths()
        tokens_per_word = tokens_per_unique_word.take(encoded_words.indices).to_numpy()
        n_tokens = row_sums(tokens_per_word, np.asarray(words.offsets))
        return [batch["doc_id"], pc.binary_length(batch["text"]), n_tokens]

    schema = "doc_id long, n_bytes long, n_tokens long"
    return map_chunks(
        select_id_and_text(docs), count_batch, schema, chunk_bytes=BATCH_BYTES
    )
