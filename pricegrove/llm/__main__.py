from pricegrove.llm.cli import main

main()
