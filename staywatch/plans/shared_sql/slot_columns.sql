features[1] AS f0, features[2] AS f1, features[3] AS f2, features[4] AS f3,
features[5] AS f4, features[6] AS f5, features[7] AS f6, features[8] AS f7,
features[9] AS f8, features[10] AS f9, features[11] AS f10, features[12] AS f11,
features[13] AS f12, features[14] AS f13, features[15] AS f14, features[16] AS f15
