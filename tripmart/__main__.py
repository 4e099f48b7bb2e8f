"""CLI entry point. Run ``python -m tripmart`` or pass this file to ``spark-submit``."""

from tripmart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
