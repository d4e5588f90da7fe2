"""Entry point for ``python -m deedbook``; this file can also be passed to ``spark-submit``."""

from deedbook.cli import main

if __name__ == "__main__":
    main()
