"""REST feeds read by Spark executors.

* :func:`fetch_documents` GETs one URL per request row in parallel tasks and
  returns each whole response body as one record.
* :func:`array_records` turns JSON-array bodies into one record per element
  (parsed on the JVM side).
* :class:`RestPollDataSource` is a streaming source that polls a list of
  URLs again and again; the offset is the poll number, so every element of
  every poll becomes a record tagged with its ``poll_id``, which no restart repeats.

Fetching is the only Python step; parsing and everything after it are
Spark expressions. ``file:`` URLs are accepted (a folder is read as the
concatenation of its files), which lets landed responses be replayed.
"""

from __future__ import annotations

import json
import os
import re
import sys
import time
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import ArrayType, StringType

FETCHED = "status int, body string, error string"

# Fetching runs in Python workers that may not have this package installed;
# this module is self-contained and travels with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fetch_url(url: str, timeout: float = 30.0, headers: dict[str, str] | None = None
              ) -> tuple[int, str]:
    """GET ``url`` and return (status, text). A ``file:`` folder yields its files' text."""
    if url.startswith("file:"):
        path = url[len("file://"):] if url.startswith("file://") else url[len("file:"):]
        if os.path.isdir(path):
            parts = sorted(p for p in os.listdir(path) if not p.startswith(("_", ".")))
            text = "".join(open(os.path.join(path, p), encoding="utf-8").read() for p in parts)
            return 200, text
    request = urllib.request.Request(url, headers=headers or {})
    with urllib.request.urlopen(request, timeout=timeout) as response:
        # Local file responses carry no HTTP status; reading one succeeded.
        status = response.status if response.status is not None else 200
        return status, response.read().decode("utf-8")


def fetch_documents(requests: DataFrame, url_col: str = "url", partitions: int | None = None,
                    fetch: Callable[[str], tuple[int, str]] = fetch_url) -> DataFrame:
    """Fetch each request's URL once; one output row per request with status and body.

    ``partitions`` bounds how many tasks fetch at the same time (a rate limit
    per endpoint); by default the requests keep their partitioning. A failed
    fetch gives a NULL body and the error text instead of failing the job.
    """
    if partitions:
        requests = requests.repartition(partitions, url_col)
    columns = requests.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            status, body, error = [], [], []
            for url in batch[url_col]:
                try:
                    code, text = fetch(url)
                    status.append(code)
                    body.append(text)
                    error.append(None)
                except Exception as err:
                    status.append(None)
                    body.append(None)
                    error.append(f"{type(err).__name__}: {err}")
            out = batch.copy()
            out["status"] = pd.array(status, dtype="Int32")
            out["body"] = body
            out["error"] = error
            yield out

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                       for f in requests.schema.fields if f.name in columns)
    return requests.mapInPandas(run, f"{schema}, {FETCHED}")


def array_records(fetched: DataFrame, body: str = "body") -> DataFrame:
    """One row per element of a JSON-array body: ``element_no`` and the element's JSON text.

    A page that failed or holds no array stays as one row without an element,
    so an incomplete feed shows; :func:`failed_pages` tells such rows. An
    empty array has no rows.
    """
    elements = F.coalesce(F.from_json(F.col(body), ArrayType(StringType())),
                          F.array(F.lit(None).cast("string")))
    found = fetched.select(*[c for c in fetched.columns if c != body],
                           F.posexplode(elements).alias("element_no", "value"))
    return found.withColumn("element_no", F.when(F.col("value").isNotNull(), F.col("element_no")))


def failed_pages(records: DataFrame) -> DataFrame:
    """The rows of :func:`array_records` that stand for pages without a readable array."""
    return records.where("element_no IS NULL")


class _Poll(InputPartition):
    """One poll's share of the URLs: given here, or in a file of the request table."""

    def __init__(self, poll_id: int, urls: list[str], file: str | None = None):
        self.poll_id, self.urls, self.file = poll_id, urls, file


def _request_folder(path: str):
    """The file system of a folder that Spark names, and the path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^file:/*", "/", path).replace("s3a://", "s3://", 1))


class _PollReader(DataSourceStreamReader):
    """Polls are numbered by the clock: poll ``n`` belongs to the ``n``-th interval since 1970.

    So a restarted stream neither repeats a number nor has to remember one.
    Intervals that passed while nothing ran have no poll.
    """

    def __init__(self, options: dict[str, str]):
        self.urls = json.loads(options.get("urls", "[]"))
        self.requests = options.get("requests")
        self.interval = float(options.get("interval", "60"))
        self.max_polls, self.polls = int(options.get("maxPolls", "0")) or None, 0
        self.first = self.latest = self.current()

    def current(self) -> int:
        return int(time.time() // self.interval)

    def initialOffset(self) -> dict:
        return {"poll": self.first}  # Spark may ask for it after the latest offset

    def latestOffset(self) -> dict:
        if self.polls == self.max_polls:
            return {"poll": self.latest}
        # A bounded run waits for its next interval, so that it ends after its last poll and not between two.
        while self.max_polls and self.current() < self.latest:
            time.sleep(self.interval / 10)
        if self.current() >= self.latest:
            self.latest = self.current() + 1
            self.polls += 1
        return {"poll": self.latest}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if end["poll"] <= start["poll"]:
            return []
        number = end["poll"] - 1
        polls = [_Poll(number, [url]) for url in self.urls]
        if self.requests:
            from pyarrow import fs

            system, root = _request_folder(self.requests)
            polls += [_Poll(number, [], f"{self.requests}/{f.base_name}") for f in system.get_file_info(fs.FileSelector(root))
                      if f.base_name.endswith(".parquet")]
        return polls

    def read(self, partition: _Poll):
        import datetime as dt

        urls = partition.urls
        if partition.file:
            import pyarrow.parquet as pq

            system, path = _request_folder(partition.file)
            urls = pq.read_table(path, columns=["url"], filesystem=system).column("url").to_pylist()
        for url in urls:
            polled_at = dt.datetime.now(dt.timezone.utc)
            status, body = fetch_url(url)
            yield (partition.poll_id, url, polled_at, status, body)

    def commit(self, end: dict) -> None:
        pass


class RestPollDataSource(DataSource):
    """Streaming source ``rest_poll``: each micro-batch is one poll of every URL, fetched by executors.

    Options: ``urls`` (a JSON list, one task for each) or ``requests`` (a
    Parquet folder with a column ``url``, one task for each file); ``interval``,
    the seconds from poll to poll; ``maxPolls``, the most polls of one run (0 polls forever).
    """

    @classmethod
    def name(cls) -> str:
        return "rest_poll"

    def schema(self) -> str:
        return "poll_id bigint, url string, polled_at timestamp, status int, body string"

    def streamReader(self, schema):
        return _PollReader(self.options)


def poll_stream(spark, urls: list[str] | str, max_polls: int = 0, dedup_within: str | None = None,
                interval: float = 60) -> DataFrame:
    """A stream of every element returned by polling ``urls``, tagged with ``poll_id``.

    ``urls`` is a short list or the path of a Parquet folder of requests. Feeds
    without a cursor return the same elements on every poll, and all of
    them are kept by default. With ``dedup_within`` (such as ``"1 hour"``) an
    element equal to one seen within that much poll time is dropped; the
    state holds one digest per element and is bounded by that window.
    """
    spark.dataSource.register(RestPollDataSource)
    reader = spark.readStream.format("rest_poll").option("maxPolls", str(max_polls)).option("interval", str(interval))
    polled = (reader.option("requests", urls) if isinstance(urls, str) else reader.option("urls", json.dumps(urls))).load()
    records = array_records(polled)
    if dedup_within:
        records = (records.withColumn("_digest", F.sha2(F.col("value"), 256))
                   .withWatermark("polled_at", dedup_within)
                   .dropDuplicatesWithinWatermark(["_digest"]).drop("_digest"))
    return records
