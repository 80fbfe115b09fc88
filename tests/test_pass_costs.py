"""Test that passes over blocks avoid TCP send delays and decompression overhead."""

import socket
import sys
from operator import add

from riskloom.models import blocks


def test_worker_sockets_enable_tcp_nodelay(spark):
    marker_module = blocks.WORKER_MARK

    def get_nodelay_flags(_) -> list[int]:
        open_sockets = [
            sock
            for sock in sys.modules[marker_module].connections
            if sock.fileno() >= 0
        ]
        return [
            sock.getsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY)
            for sock in open_sockets
        ]

    nodelay_flags = blocks.summarise(
        spark.sparkContext.parallelize(range(2), 2), get_nodelay_flags, add
    )
    assert nodelay_flags and all(nodelay_flags)


def test_blocks_are_cached_deserialized_with_disk_fallback(spark):
    with blocks.held(spark.sparkContext.parallelize(range(2), 2)) as cached_rdd:
        assert (
            cached_rdd.getStorageLevel().deserialized
            and cached_rdd.getStorageLevel().useDisk
        )
