from fundscope.runner import main

main()
