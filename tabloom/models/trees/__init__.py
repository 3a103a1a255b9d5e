"""Tree learners that fit all folds and candidate models of an experiment in shared passes."""
