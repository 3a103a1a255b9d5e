"""Character recognition jobs for scanned capital letters."""

from tabloom.jobs.letters.recognition import (
    letter_svm_cost_sweep,
    letter_svm_linear,
    letter_svm_rbf,
)

__all__ = ["letter_svm_cost_sweep", "letter_svm_linear", "letter_svm_rbf"]
