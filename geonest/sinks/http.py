"""Uploading NDJSON batches to an HTTP ingestion endpoint, from the executors.

Each task sends its rows in bounded batches as a multipart ``file`` part and
fails on an error status, so a failed upload fails the task (and Spark retries
it).  Retries can resend a batch, so the receiving table must tolerate
at-least-once delivery; ``batch_key`` is sent with each part to let it
deduplicate.  Nothing is collected to the driver.
"""

from __future__ import annotations

import json
import urllib.request
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame


class UploadError(RuntimeError):
    """The endpoint answered with an error status."""


def _multipart(body: bytes, field: str, filename: str) -> tuple[bytes, str]:
    boundary = uuid.uuid4().hex
    head = (
        f"--{boundary}\r\nContent-Disposition: form-data; name=\"{field}\"; "
        f"filename=\"{filename}\"\r\nContent-Type: application/x-ndjson\r\n\r\n"
    ).encode()
    tail = f"\r\n--{boundary}--\r\n".encode()
    return head + body + tail, f"multipart/form-data; boundary={boundary}"


def post_ndjson(url: str, lines: list[str], timeout: float, batch_key: str) -> int:
    """POST one batch of NDJSON lines; returns the status, raising on an error status."""
    payload = ("\n".join(lines) + "\n").encode("utf-8")
    body, content_type = _multipart(payload, "file", f"{batch_key}.json")
    request = urllib.request.Request(
        url, data=body, method="POST",
        headers={"Content-Type": content_type, "X-Batch-Key": batch_key},
    )
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            status = response.status
    except urllib.error.HTTPError as err:
        raise UploadError(f"upload of {batch_key} failed with status {err.code}") from err
    if status >= 400:
        raise UploadError(f"upload of {batch_key} failed with status {status}")
    return status


def upload_ndjson(
    lines: DataFrame,
    url: str,
    batch_rows: int = 10_000,
    timeout: float = 120.0,
    column: str = "json_line",
) -> None:
    """Send every line of ``lines[column]`` to ``url`` in batches of at most ``batch_rows``."""

    def send(rows: Iterator) -> None:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        batch: list[str] = []
        seq = 0
        for row in rows:
            batch.append(row[column])
            if len(batch) >= batch_rows:
                post_ndjson(url, batch, timeout, f"part{part}-{seq}")
                batch, seq = [], seq + 1
        if batch:
            post_ndjson(url, batch, timeout, f"part{part}-{seq}")

    lines.select(column).foreachPartition(send)


def segment_spec_json(table: str, fields: list[dict]) -> str:
    """The schema document an offline segment store expects for a dimension-only table."""
    return json.dumps({"schemaName": table, "dimensionFieldSpecs": fields})
