"""MinHash signatures for near-duplicate detection.

Type hints here must stay real types (no postponed annotations): Spark reads them to
choose the pandas UDF kind.
"""

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf


#: Shingles hashed at once.
PIECE = 4096


def minhash_udf(num_hashes: int, seed: int = 7):
    """Pandas UDF: MinHash signature of an array of 64-bit shingle hashes.

    Each of ``num_hashes`` functions is a multiply-shift hash ``(a * x + b) >> 16`` in
    wrapping 64-bit arithmetic; the signature is the per-function minimum.  Vectorised
    with numpy in pieces of a page, so memory doesn't grow with its length.
    """
    rng = np.random.default_rng(seed)
    a = (rng.integers(1, 2**63 - 1, size=num_hashes, dtype=np.int64).astype(np.uint64) << np.uint64(1)) | np.uint64(1)
    b = rng.integers(0, 2**63 - 1, size=num_hashes, dtype=np.int64).astype(np.uint64)

    @pandas_udf("array<long>")
    def signature(hashes: pd.Series) -> pd.Series:
        out = []
        with np.errstate(over="ignore"):
            for h in hashes:
                x = np.asarray(h, dtype=np.int64).view(np.uint64)
                least = np.full(num_hashes, 2**48 - 1, np.uint64)
                for start in range(0, len(x), PIECE):
                    v = (a[:, None] * x[None, start:start + PIECE] + b[:, None]) >> np.uint64(16)
                    np.minimum(least, v.min(axis=1), out=least)
                out.append(least.astype(np.int64))
        return pd.Series(out)

    return signature
