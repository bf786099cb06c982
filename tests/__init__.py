import os

# The brute-force checks factorise large matrices, which can deadlock multithreaded OpenBLAS.
os.environ["OPENBLAS_NUM_THREADS"] = "1"
