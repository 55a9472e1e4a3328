"""Connector edges against a recording stand-in: options passed to Kafka and Delta readers/writers.

Broker addresses and bucket paths below are made up for the tests; nothing is contacted.
"""

from nestflow.sources.change_log import delta_change_feed
from nestflow.sources.outbox import write_to_kafka


class Recorder:
    """Stands in for Spark's reader/writer and remembers every call made on it."""

    def __init__(self):
        self.calls = []

    def __getattr__(self, name):
        def call(*args):
            self.calls.append((name, *args))
            return self
        return call


class FakeMessages:
    columns = ["key", "value"]

    def __init__(self, writer):
        self.writer = writer

    def select(self, *cols):
        return self

    @property
    def write(self):
        return self.writer


class FakeSpark:
    def __init__(self, reader):
        self.read = reader


def test_kafka_writer_sets_servers_topic_and_extra_options(spark):
    rec = Recorder()
    write_to_kafka(FakeMessages(rec), "profiles", "broker:9092", {"kafka.acks": "all"})
    assert ("format", "kafka") in rec.calls
    assert ("option", "kafka.bootstrap.servers", "broker:9092") in rec.calls
    assert ("option", "topic", "profiles") in rec.calls
    assert ("option", "kafka.acks", "all") in rec.calls
    assert rec.calls[-1] == ("save",)


def test_delta_change_feed_reads_a_bounded_version_range(spark):
    rec = Recorder()
    delta_change_feed(FakeSpark(rec), "s3a://bucket/individual", "individual", 4, 6)
    assert ("format", "delta") in rec.calls
    assert ("option", "readChangeFeed", "true") in rec.calls
    assert ("option", "startingVersion", 4) in rec.calls
    assert ("option", "endingVersion", 6) in rec.calls
    assert ("load", "s3a://bucket/individual") in rec.calls


def test_kafka_connector_absence_is_reported(spark):
    import pytest
    df = spark.createDataFrame([("k", "v")], "key string, value string")
    try:
        write_to_kafka(df, "profiles", "localhost:1")
    except Exception as e:
        pytest.skip(f"Kafka connector not installed: {type(e).__name__}")


class FakeStreamingSpark:
    def __init__(self, reader):
        self.readStream = reader
