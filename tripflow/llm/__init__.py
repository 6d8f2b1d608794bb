"""Operators that turn a raw crawl into training data for language models.

| Module | Purpose |
| --- | --- |
| `html_extraction` | Extract each web page's main content by voting across pages from the same host |
| `warc` | Read and write WARC archives, including segmented and revisit records |
| `language_id` | Train a language classifier on labelled texts and predict languages |
| `quality_rules` | Filter out low-quality text, ordering rules by rejections per unit cost |
| `exact_dedup` | Group exact duplicates |
| `jaccard_join` | Group near-duplicates |
| `substring_dedup` | Remove passages that already appear in an earlier document |
| `spelling_variants` | Map rare spellings to their canonical form |
| `conversation_trie` | Find shared conversation prefixes and the savings from processing each only once |
| `mixing` | Interleave sources in target proportions |
| `sentencepiece_codec`, `token_counts` | Convert text to token ids and count subword tokens |
| `top_k_search` | Run exact top-k inner product search over vectors |

Conventions shared by all operators:

- Operators read only the columns they reference, regardless of what other columns are named. When input columns are
  passed through, an output column replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.
- Row-wise operators return every row, including duplicates and rows with a null id. Operators that compare rows
  ignore null ids and deduplicate by id, keeping the row with the maximum content value.
- Each text is loaded fully into memory, so a task needs a small multiple of the size of its longest text.
- Intermediate tables are written as Parquet under `spark.checkpoint.dir`, so an executor failure loses only its running
  tasks. These tables are deleted when the application ends.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
