import platform
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from newsdwell.llm import bpe, suffix_dedup
from tests.llm.made_up import generate_text


def resident_megabytes() -> float:
    return (
        int(Path("/proc/self/status").read_text().split("RssAnon:")[1].split()[0])
        / 1024
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="only the GNU C library can be told to return memory",
)
@pytest.mark.parametrize(
    "task",
    [bpe._request_token_ids, lambda block: suffix_dedup._send_anchors(50, block)],
)
def test_task_releases_freed_worker_memory_to_os(task):
    block = SimpleNamespace(
        number=0, count=1, ids=np.array([1]), texts=pa.array([generate_text(200, 1)])
    )
    task(block)
    # The retained allocations fragment the heap, so the allocator cannot release the freed 200 MB on its own.
    retained = [b"x" * size for size in [20_000] * 10_000][::100]
    rss_before_mb = resident_megabytes()
    task(block)
    assert len(retained) == 100 and resident_megabytes() < rss_before_mb - 100
