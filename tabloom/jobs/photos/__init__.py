"""Photo classification jobs that use a pre-trained network."""

from tabloom.jobs.photos.labelling import image_classification, label_photos

__all__ = ["image_classification", "label_photos"]
