"""HTTP JSON source: fetch a table of URLs on the executors.

Requests are spread over partitions with ``mapInPandas``; each task fetches its URLs one by one with a timeout and
returns ``(url, status, body, error)``. The transport is a parameter so that jobs can be exercised without a
network and so that a caller can add authentication or retries. Spark may rerun a task, so a job should store the
responses before using them twice rather than fetch again.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = "url string, status int, body string, error string"

DEFAULT_TIMEOUT_SECONDS = 10

Transport = Callable[[pd.DataFrame, float], pd.DataFrame]


def urllib_transport(requests: pd.DataFrame, timeout: float) -> pd.DataFrame:
    """GET every ``url`` of the batch; HTTP errors keep their status and body, other failures their message."""
    out = []
    for url in requests["url"]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                out.append((url, response.status, response.read().decode("utf-8"), None))
        except urllib.error.HTTPError as error:
            body = error.read().decode("utf-8", errors="replace") if error.fp else None
            out.append((url, error.code, body, str(error)))
        except (urllib.error.URLError, TimeoutError, OSError) as error:
            out.append((url, None, None, str(error)))
    return pd.DataFrame(out, columns=["url", "status", "body", "error"])


def fetch(requests: DataFrame, transport: Transport | None = None, timeout: float = DEFAULT_TIMEOUT_SECONDS,
          partitions: int | None = None) -> DataFrame:
    """Fetch every row's ``url`` (other columns are passed to the transport) and return the responses."""
    send = transport or urllib_transport
    spread = requests.repartition(partitions) if partitions else requests

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            result = send(batch, timeout)
            yield result.astype({"status": "Int32"})[["url", "status", "body", "error"]]

    return spread.mapInPandas(run, RESPONSE_SCHEMA)


def failed_responses(responses: DataFrame) -> DataFrame:
    """Responses that are not 2xx, including those that never got a status."""
    return responses.where(F.col("status").isNull() | (F.col("status") < 200) | (F.col("status") > 299))
