"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

The corpus and benchmark are split into passages and weighted by TF-IDF. A randomised SVD over all
passages yields a latent space, where every document window is compared with the benchmark by
cosine similarity. Surrounding text can dilute that similarity, so any window containing enough of
an item's words to be a leak is also a candidate. Candidates are then verified by their word-level
longest common subsequence, and by whether they contain the item's answer.
"""

from tierhouse.llm.decontamination.search import (
    LeakSearch,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)

__all__ = ["LeakSearch", "drop_contaminated", "find_leaks", "flag_contaminated"]
