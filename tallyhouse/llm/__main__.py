from tallyhouse.cli import main
from tallyhouse.llm import jobs

main(modules={"corpus": jobs})
