"""Persist a Bloom filter of keys so that later load cycles can prefilter their rows."""

from dimhistory.operators.bloom import BloomFilter
from dimhistory.sources.store import Store

TABLE = "key_filter"


def write_filter(store: Store, bloom_filter: BloomFilter) -> None:
    with store.transaction():
        store.replace(TABLE, bloom_filter.blocks)
        store.set_properties(
            filter_key=list(bloom_filter.key), filter_blocks=bloom_filter.block_count
        )


def read_filter(store: Store) -> BloomFilter:
    with store.transaction():
        properties = store.properties
        return BloomFilter(
            tuple(properties["filter_key"]),
            store.read(TABLE),
            properties["filter_blocks"],
        )
