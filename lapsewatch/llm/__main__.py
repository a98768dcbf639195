from lapsewatch.cli import main
from lapsewatch.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
