"""Words of many texts at once, as codes into a dictionary."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def translation(blanks: bytes, marks: bytes = b"") -> bytes:
    """A table for ``bytes.translate``: A-Z to lower case, ``blanks`` to a space and ``marks`` to a line end."""
    capitals = bytes(range(ord("A"), ord("Z") + 1))
    return bytes.maketrans(capitals + blanks + marks, capitals.lower() + b" " * len(blanks) + b"\n" * len(marks))


def word_codes(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """Codes of the words between spaces, and the words in the order of their codes from 1. A line end is code 0."""
    tokens = pc.split_pattern(pa.array([text.replace(b"\n", b" \n ")], pa.large_binary()).cast(pa.large_string()), " ").flatten().dictionary_encode()
    ends = pc.or_(pc.equal(tokens.dictionary, ""), pc.equal(tokens.dictionary, "\n")).to_numpy(zero_copy_only=False)
    code = np.where(ends, 0, np.cumsum(~ends)).astype(np.int32)
    code[pc.equal(tokens.dictionary, "").to_numpy(zero_copy_only=False)] = -1
    codes = code[tokens.indices.to_numpy()]
    return codes[codes >= 0], tokens.dictionary.filter(pa.array(~ends))
