"""Entry point for `python -m erario` and for `spark-submit`."""

from erario.cli import main

if __name__ == "__main__":
    main()
