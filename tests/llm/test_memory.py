"""Tests for driver memory retained between pipeline steps."""

from pathlib import Path

from chatsieve.llm.documents import stored_step


def test_stored_step_releases_freed_native_memory_to_os(spark):
    jvm, df = spark._jvm, spark.range(3)
    unsafe_platform = jvm.org.apache.spark.unsafe.Platform
    status_path = Path(jvm.java.io.File("/proc/self/status").getCanonicalPath())

    def get_rss_mb() -> int:
        return int(status_path.read_text().partition("VmRSS:")[2].split()[0]) >> 10

    stored_step(df, lambda x: x, "first")
    # Fragment the heap: live blocks between the freed ones stop the allocator from trimming it automatically.
    blocks = [unsafe_platform.allocateMemory(100_000) for _ in range(3000)]
    for block in blocks:
        unsafe_platform.copyMemory(None, blocks[0], None, block, 100_000)
    for block in set(blocks) - set(live_blocks := blocks[::-20]):
        unsafe_platform.freeMemory(block)
    rss_before = get_rss_mb()
    stored_step(df, lambda x: x, "second")
    rss_after = get_rss_mb()
    for block in live_blocks:
        unsafe_platform.freeMemory(block)
    assert rss_before - rss_after > 100
