"""Run one operator on Parquet input and write the result to a new directory.

Usage: ``python -m presslake.llm OPERATOR INPUT OUTPUT``
"""

from presslake.llm.cli import main

if __name__ == "__main__":
    main()
