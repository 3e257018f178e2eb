from logweir.cli import main

main()
