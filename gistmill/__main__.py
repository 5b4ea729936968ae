"""Run ``python -m gistmill``, or pass this file to spark-submit."""

from gistmill.cli import main

if __name__ == "__main__":
    main()
