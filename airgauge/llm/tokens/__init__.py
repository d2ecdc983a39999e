"""Token id storage in compressed, checksummed blocks: tokenization, range coding and Spark file I/O."""

from airgauge.llm.tokens.files import (
    read_token_blocks,
    token_digest,
    write_token_blocks,
)

__all__ = ["read_token_blocks", "token_digest", "write_token_blocks"]
