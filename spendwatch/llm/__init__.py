"""Operators that prepare a text corpus for training language models.

| Module | Purpose |
| --- | --- |
| `quality` | Filter out low-quality documents, with a guaranteed bound on false rejections |
| `simhash`, `minhash` | Fingerprint documents and cluster near-duplicates |
| `personal_data`, `secret_scan` | Detect and remove PII and secrets |
| `language`, `toxicity` | Classify documents with models trained on labelled data |
| `mixing` | Sample and order documents using a curriculum of source weights |
| `bpe`, `token_counts` | Encode, decode and count tokens |

Unless documented otherwise, an operator returns one row per input row, including duplicates, and
no rows for empty input. It passes through the input columns named in `keep` (all by default) and
adds its own, which replace input columns of the same name. Null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
