"""``DataFrame -> DataFrame`` transformations. None of them runs Python on the executors."""
