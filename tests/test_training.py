"""Training: gradients against finite differences, Adam, batching, fit."""

import numpy as np
import pandas as pd
import pytest

from cellnet.operators import batch_network as bn


def _mean_loss(layers, pools, x, y):
    z = bn.forward(x, layers, pools)
    loss, _ = bn.softmax_cross_entropy(z, y)
    return loss.mean()


def test_pool_gradient_goes_to_lowest_tied_cell():
    x = np.zeros((1, 2, 2, 1))
    x[0, 0, 1, 0] = 1.0
    x[0, 1, 0, 0] = 1.0
    out, arg = bn.pool_forward(x)
    d = bn.pool_backward(np.ones_like(out), arg, x.shape)
    assert d[0, :, :, 0].tolist() == [[0.0, 1.0], [0.0, 0.0]]
