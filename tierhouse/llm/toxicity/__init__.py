"""Toxicity scoring with weak supervision.

Cheap lexicon- and pattern-based labelling functions (voters) run on every document. A generative
label model estimates their accuracies and correlations, and combines their votes into probabilistic
labels. A linear classifier is then trained on those labels (see Ratner et al., "Snorkel", 2017).
"""

from tierhouse.llm.toxicity.scoring import ToxicityModel, fit_toxicity

__all__ = ["ToxicityModel", "fit_toxicity"]
