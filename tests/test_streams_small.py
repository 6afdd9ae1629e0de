"""Small end-to-end checks of the stream helpers on folders."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from vigilant.sources.streams import publish_messages, read_message_stream

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def test_folder_round_trip(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame([(1, T0, b"s1", b'{"a":1}'), (2, T0, None, b'{"a":2}')],
                          "msg_id long, received_at timestamp, key binary, value binary") \
        .write.parquet(src)
    q = publish_messages(read_message_stream(spark, src), out, str(tmp_path / "ck"),
                         trigger={"availableNow": True})
    q.awaitTermination()
    got = sorted((bytes(r.value), None if r.key is None else bytes(r.key))
                 for r in spark.read.parquet(out).collect())
    assert got == [(b'{"a":1}', b"s1"), (b'{"a":2}', None)]
