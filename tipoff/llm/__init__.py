"""Text corpus preprocessing for language model training.

| Module | What it does |
| --- | --- |
| `url_filters` | Allows or blocks pages using URL pattern rules |
| `licenses` | Detects each file's licence from its own notice or the nearest licence file |
| `quality_rules` | Filters out short, repetitive and poorly tokenised documents |
| `quality_classifier` | Trains a quality classifier on labelled documents and scores the rest |
| `jaccard_join` | Clusters near-duplicate documents by Jaccard similarity of word n-grams |
| `embedding_dedup` | Clusters near-duplicate embeddings by cosine similarity |
| `substring_dedup` | Removes passages that already appear in an earlier document |
| `mixing` | Samples sources in target proportions to fill a token budget |
| `token_counts` | Computes token counts for a unigram tokenizer without materialising tokens |
| `piece_codec` | Encodes text to SentencePiece IDs and decodes it back |
| `token_alignment` | Aligns the tokens of two tokenizers and counts ID co-occurrences |
| `collocations` | Extracts collocations (strongly associated words) for each language |
| `nearest_neighbours` | Indexes vectors for nearest-neighbour search and measures recall |

`queries` applies these to a folder of tables; the remaining modules are shared utilities. Nothing
else in the library imports this package.
"""
