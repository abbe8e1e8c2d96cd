"""The rating job as a script: ``spark-submit rating_job.py <rating lines>``."""

from ratingkit.cli import main

if __name__ == "__main__":
    main()
