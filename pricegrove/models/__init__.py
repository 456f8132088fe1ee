"""Tree ensembles stored as tables, with scoring, prediction explanations and feature ranking."""
