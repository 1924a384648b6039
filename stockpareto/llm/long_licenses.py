"""Digests of the full texts of common longer licences."""

#: SPDX identifier, without "only" or "or-later", which the text itself does not tell; digests of the canonical text.
#: A licence has several: with and without its closing instructions, with http and https addresses, and with the
#: publisher's earlier and later postal address.
LONG_LICENSES = {
    "Apache-2.0": (
        "04e64e0427d80fdde16fa8415931bf2c09bc943f13ec322a09df188bf23a3543",
        "119e2da0e9ec849d113a40405b338c1bbbd2ef9194c22bf2740fa4e195411c40",
        "4a6318c7afd8feed8c4463ea5ae0f2f609d433928a8b17f31104c8e7743de2c5",
        "4d82b1bff1ec74deb3a29bbe890a43fcd5d6d11ae4b24b20d2c0ef74a1b12809",
        "824065d72ca31b7c727341396be4cf76f464b15d9bef680a3638007ce92a009f",
        "b93faad605f4e5d56d92cb01789c993887913c893e441b2305b4f880a9cead93",
    ),
    "Artistic-1.0-Perl": (
        "08f1dc258c8f9e175155356aa1dd0dead8cfdec586bc1bb4c8b1452699a91702",
    ),
    "CC-BY-SA-3.0": (
        "0d0c4d47df5207b2d72210c50f885ade649875dce96827a77ce74a9fddbc6544",
        "1121a42032a8472713aeddf6149884054f42b8826c582331c8e45e1817269eaa",
        "15afa9ea300014cd020241368ed9a7318902764704a80815c28325469809ae39",
        "91dd68724af58d612beb765e21de17256aaaddbf198b9f1ee976796220f6ff05",
    ),
    "CC-BY-SA-4.0": (
        "23dd614ee2e7851a45d421d5c8e2858819f770eac9e1c9ff6e918f08f5bfbdf6",
        "6fd32d7fe30fa66c101714769c97e3e375bdf90cc19532508e2dfb4d98a92a9d",
    ),
    "CC0-1.0": (
        "cccf7894e1b9f4ba9f97728bf0c5baf9e07bc2ac93da7a51556451b1fb2b868e",
    ),
    "GFDL-1.2": (
        "4bec76f27f2bbbf8f4f9d121d330eb3657cb4297ef50f8ead8668e0f46ba1d78",
        "5379e6f33e826ba185b23fd11a414555c2161fda481478babd1e73a3ae098a71",
        "915561db8eb69b9193eeb710593d298365e0c52787feb731c684977d5b417af7",
        "94541e73869af10ab6bd68a29575eede324e54e7d5237e7386d12444f593af60",
    ),
    "GFDL-1.3": (
        "93d6108daecdddc5f284cf8f2512fb0d72f6e9ee12381feb9704ba194b00c3e6",
        "a92fdbaeafedd9cbeb812ebbded06ee07e3b1427c81cfc333e682109c594d826",
    ),
    "GPL-1.0": (
        "6375a768fd262bf5281905a9585411d2d0fb4ea15cb08cfcba49f73fedb82abc",
        "89f75ffda938e788be38679f9f83e317c2a03398fccf03ee60505d44d1bf9f70",
        "eafda7cb5e995143f4d45ef2107eb160d6856afabed7c48b1b317303bc40a7e6",
    ),
    "GPL-2.0": (
        "01fb54bbeecb4129fbe6ad8f9e17f75e0e6746efafca1b4fc03d2a5b9d8059ae",
        "031ce0347a7bfaa9fea9fb34dc0def0f70d366e9b6aeab50cf9537178d0d9d50",
        "10c5ccfff21d19122e63d737c7fe1ddb9c84bd38919c41b679933587e1bbec2f",
        "204354f4ce2c7d402ca9ad1c08c91b4301b495a0769207c9817a1e1536f3dab2",
        "3417af4a4eb07583be14c0185e9a1834057e320931de2c5bf39c217a03fe79a0",
        "41326808ad324a2d0a7d92184ee37e7903e2f17ceda2f0bdb2610155d8ab5cd9",
        "42a2063beecb82de51a227e52a22e4acf4fa0d052827262e6bb57835e02e10e9",
        "495877256ecdef82618fbdecb4b93ffbb12ad21a4e2ea8c5ad51cfe666eb14de",
        "58f387b55eb95a9c5a6ef16e9064e1bfa9420a69181c677ee6eddf6ed1397cfd",
        "5cb6370ac80145bff27a54858e51a973da8c42e030e5803cfe2c3953ae0150ac",
        "6d332dc4c3c5293a73c6c9da402f9bbc970b3bb1eb472f577e00580573469808",
        "71f3bc98cacf711b6e2ff997b37641e59cc5bf623e7c0f0e8343aed2626f4ec9",
        "724c8299687866f11de217ce9f08e16805bc84b71e66d8c4ea1307d371e33a4f",
        "765649880cdff92fe5ac36da2f80c5d70533878beda24dba289f983bd3913453",
        "78e9c9f811bd1ba04ed6d619d3e51a759305d2f124cee9defa3535ba4a24bd25",
        "7e9e54e0f2519792515bde4df75525868585526e26b4af20f784159a42acec63",
        "949d7b0a70d9281ea0bb37fd8aa082f26cd4efcfbb376d0dccad043e772c09a0",
        "b1abfb46077acd6c0450274e16fe4cb4610ec546c090c5977a069c5f74340774",
        "b1c5aa1739d6987e6a07d17aec22866668fd58e96c5bf8b42f8885db04de1a31",
        "bdf38469899e13b914cf4555a4606ddcc8b2faddcedc662286f649b36212f225",
        "c2eea7a9d82a254e540a96d8107801d93d00bcef2742a78b7e8e8d0c0efcbd1c",
        "e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34",
        "e249f505e62dffe815578ec3db5a6db73656b478c8009135cab65e1168f7dc96",
        "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821",
    ),
    "GPL-3.0": (
        "092a7f3b82e6c22949b46388bca99e725b6e756f1c2b1e3f575447fbd44b6191",
        "45d55e6a1f1db973422ccbae8d15b1ad6389e7c384bfc422b46f5e230b86ecaf",
        "9faf4f9b13ca844eeee37346a77dec74f558096ac2b418782a99c8afe4c772da",
        "a8cd54d6683aa630f0b8d05d56184ad91dc486756da2df61c94d3e4e8d5ecb68",
        "ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636",
        "eaab5d82fdcca441d83a1913bbf07e4de3a739e190578c0bffde24f84e93bb2a",
    ),
    "LGPL-2.0": (
        "084782a05c82d5e85c704f06bab601971e84b3b9b90a51c95ffcff2b342d9cf2",
        "0e3c184176a70698802350b8f697a92e908601a66f8f622e8d4c08c9e90e0a8f",
        "430627da7218a92ab4a6d75d5140cdb70ee750be7a53f913299b37e0d1b0eea2",
        "504542bce5421b0f5a7e63ddb55443ccb300b27a65ba6bfc1370fed16a3af260",
        "5ce88337a2fce97b0f2b6aac63afc49927c0dc31e15bf530a83e603e1d298d8b",
        "61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908",
        "c7de4b21da394bbb98407cbdd151af9fe43076eccce5ecd393e12a1eb70a3bfc",
        "dc842683831d008ff5f32600206cfd765e4d05df71fe831b1b4b31462fa2fff1",
    ),
    "LGPL-2.1": (
        "22c89dcbeb088cc272f59d1d0185b01e571f6eeb4c677b6ebe683a355ea92717",
        "45ab1a2a290e74e8c905ed1fbb6a81f1d48fe964330aa7855ba1aa1f88306f09",
        "48d2010e70a815a564f914b0c7c1e80d7a6843793348fed3684c957112fe0aa4",
        "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891",
        "4f163e21ac81a5bb5b92c19ede75a32428e1338af052850b5a7c1162f56ca800",
        "5db6a0cf025514ea4a904dd0c2731b3a48aec5259d5f1ec782685806040d7b6a",
        "75fd50abdf9b6ede6e1241986dd3e5850aa7c83b83892f5bce9e206765724836",
        "a5ac783c64dc7fa3fe7b641692ee7b8da491bd87f613c9bb99618a9469e71c47",
        "bd06b7347431b0fc243c0e32d1668ab362329b4a591386570abd310334f6fbdb",
        "bf2f0c6bf1c47b3b1e3cbedeefecddd1e7db21d1919858d45c2f918efaf426df",
        "df8b7d554d9ba4683d95046dc0cd8fdf6c063841a3cfabcf242ab40e69237421",
        "e8569a0bd486071c6889615f7a331a9c15914f9f684e92e729d2b90d5bed08f9",
    ),
    "LGPL-3.0": (
        "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    ),
    "MPL-1.1": (
        "26ba73e836ecb04fe87d5eca80ca27cff1afa2d7683455be1517bd23b8d27986",
        "cbbde7eeab9b4d180dc00b34252f800e97fb1cddbab38ed8c0c73b956dc2cbf6",
    ),
    "MPL-2.0": (
        "9eab7902f21bef0326dee4ed0cae1402c781cbf1f8e3dbeed6fbe176d641bb13",
        "f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a",
    ),
}
