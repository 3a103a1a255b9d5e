"""Entry point for `python -m tabloom` and spark-submit."""

from tabloom.cli import main

if __name__ == "__main__":
    main()
