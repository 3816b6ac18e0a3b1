"""Run one of the corpus plans over a folder of tables."""

import argparse

from daybook.cli import add_commands, get_public_functions, run_command
from daybook.llm import plans

if __name__ == "__main__":
    parser = argparse.ArgumentParser("python -m daybook.llm", description=__doc__)
    offered = get_public_functions(plans)
    del offered[plans.read_corpus_table.__name__]
    add_commands(parser, offered)
    run_command(vars(parser.parse_args()))
