"""Test that texts are sent to Python workers in size-limited batches. All texts are synthetic."""

import pyarrow as pa

from careledger.llm import byte_bpe, texts
from tests.llm.samples import documents
from tests.tables import values

TEXT_BYTES = 100_000


def test_long_texts_are_sent_untruncated_in_bounded_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    spark.conf.unset(texts.BATCH_BYTES_CONFIG_KEY)
    docs = spark.range(0, 200, 1, 1).selectExpr(
        f"rpad(string(id), {TEXT_BYTES}, 'x') AS text"
    )
    lengths_df = docs.select(
        texts.map_texts(lambda batch: pa.array(map(len, batch), pa.int64()), "long")
    )
    assert values(lengths_df) == [TEXT_BYTES] * 200
    assert (
        max(values(docs.mapInArrow(get_batch_sizes, "size long")))
        < texts.BATCH_BYTES + 2 * TEXT_BYTES
    )


def test_custom_batch_size_is_preserved_and_does_not_change_token_ids(
    spark, vocabulary, encoding
):
    session = spark.newSession()
    session.conf.set(texts.BATCH_BYTES_CONFIG_KEY, "200")
    rows = [(n, f"the wórd{'s' * (n % 9)} number {n} " * (n % 5)) for n in range(200)]
    encoded_df = byte_bpe.encode(documents(session, rows), vocabulary, table_words=20)
    assert dict(values(encoded_df)) == {
        n: encoding.encode_ordinary(text) for n, text in rows
    }
    assert session.conf.get(texts.BATCH_BYTES_CONFIG_KEY) == "200"
