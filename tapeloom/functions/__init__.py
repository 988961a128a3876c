"""Column expressions for prices, symbols, feeds, times, file names and search patterns."""
