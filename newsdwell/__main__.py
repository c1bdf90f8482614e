from newsdwell.cli import main

main()
