from songpost.cli import main
from songpost.llm import queries

if __name__ == "__main__":
    main(program="songpost.llm", modules=[queries])
